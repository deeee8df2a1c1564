"""Training windows from conversations, with a mask over what the model learns.

Prefix sums of turn lengths cut a conversation between turns into spans. Each span becomes a
window that begins with the system turn and a few earlier turns, all within one budget;
assistant texts count for the loss only where they appear first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tokens of a window, marks, history and system turn included.
WINDOW_TOKENS = 512
#: At most so many earlier turns are repeated, of together at most so many tokens.
HISTORY_TURNS, HISTORY_TOKENS = 2, 128
#: Tokens that a turn's own marks take.
MARK_TOKENS = 4
#: How characters of the turn marks are written inside texts and roles.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))
TURN_END = "</turn>\n"


def escape(text: Column) -> Column:
    """Rewrite the characters that marks are made of; ``unescape`` restores them."""
    for plain, coded in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def unescape(text: Column) -> Column:
    """The text as it was before ``escape``."""
    for plain, coded in reversed(ESCAPES):
        text = F.replace(text, F.lit(coded), F.lit(plain))
    return text


def format_windows(turns: DataFrame, budget: int = WINDOW_TOKENS) -> DataFrame:
    """Windows of every conversation: conv_id, window, text, n_repeated and loss.

    ``loss`` lists the parts of ``text`` (start and length in characters) that are
    trained on; the first ``n_repeated`` turns of a window stand in an earlier one
    already. Only a turn that is too long for the budget beside the system turn exceeds it, in a
    window without history. Turns go by turn number, then role, then text, nulls first; a null text
    or role is empty. Repeated rows are turns of their own.
    """
    order = "partition by conv_id order by turn, role, content"
    turns = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                          F.coalesce("text", F.lit("")).alias("content"))
             .withColumn("tokens", MARK_TOKENS + F.regexp_count("content", F.lit(r"\S+")))
             .withColumn("place", F.expr(f"row_number() over ({order})"))
             .withColumn("before", F.expr(f"sum(tokens) over ({order} rows unbounded preceding)")
                         - F.col("tokens"))
             .withColumn("system", F.expr(
                 f"first(if(role = 'system', tokens, 0)) over ({order} rows unbounded preceding)"))
             # Cells of the prefix sums: turns inside a cell stay together. One that reaches beyond
             # its cell ends their span if there is room, or is a span of its own.
             .withColumn("room", F.greatest(F.lit(1), budget - HISTORY_TOKENS - F.col("system")))
             .withColumn("cell", F.floor(F.col("before") / F.col("room")))
             .withColumn("cell_begins", F.expr("min(before) over (partition by conv_id, cell)"))
             .withColumn("begins", (F.col("cell") > F.expr(f"coalesce(lag(cell) over ({order}), -1)")) | (
                 F.col("before") + F.col("tokens") - F.col("cell_begins") > F.col("room")))
             .withColumn("span", F.expr(f"count_if(begins) over ({order} rows unbounded preceding) - 1"))
             .withColumn("left", budget - F.col("system") - F.expr("sum(tokens) over (partition by conv_id, span)"))
             .withColumn("last_span", F.expr("max(span) over (partition by conv_id)")))
    later = []
    for step in range(1, HISTORY_TURNS + 1):
        next_span = F.expr(f"lead(span, {step}) over ({order})")
        previous = F.expr(f"lead(span, {step - 1}) over ({order})")
        gap = F.expr(f"lead(before, {step}) over ({order})") - F.col("before")
        free = F.least(F.lit(HISTORY_TOKENS), F.expr(f"lead(left, {step}) over ({order})"))
        turns = turns.withColumn(f"again{step}", F.when((next_span > previous) & (gap <= free), next_span))
        later.append(F.col(f"again{step}"))
    is_system = (F.col("place") == 1) & (F.col("role") == "system")
    windows = F.when(is_system, F.sequence("span", "last_span")).otherwise(
        F.array_compact(F.array("span", *later)))
    head = F.concat(F.lit("<turn "), escape(F.col("role")), F.lit(">\n"))
    shown = (turns.withColumn("window", F.explode(windows))
             .withColumn("repeated", F.col("window") > F.col("span"))
             .withColumn("body", escape(F.col("content"))).withColumn("head", head)
             .withColumn("piece", F.concat("head", "body", F.lit(TURN_END)))
             .withColumn("start", F.expr(
                 "sum(length(piece)) over (partition by conv_id, window order by place"
                 " rows unbounded preceding)") - F.length("piece") + F.length("head")))
    learnt = F.when((F.col("role") == "assistant") & ~F.col("repeated"), F.struct(
        "start", F.length("body").cast("long").alias("length")))
    return (shown.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(F.struct("place", "piece"))).alias("pieces"),
        F.count_if("repeated").alias("n_repeated"), F.sort_array(F.collect_list(learnt)).alias("loss"))
        .filter(F.size("pieces") > F.col("n_repeated"))
        .select("conv_id", "window", F.array_join("pieces.piece", "").alias("text"),
                "n_repeated", "loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Take windows apart again: conv_id, turns (role and text), learnt texts, characters."""
    pieces = F.slice(F.split("text", TURN_END), F.col("n_repeated").cast("int") + 1, 1 << 30)
    pieces = F.filter(pieces, lambda piece: piece != "")

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, ">\n", 1)
        return F.struct(unescape(F.substr(head, F.lit(len("<turn ") + 1))).alias("role"),
                        unescape(F.substr(piece, F.length(head) + 3)).alias("text"))

    learnt = F.transform("loss", lambda part: unescape(
        F.substr(F.col("text"), (part["start"] + 1).cast("int"), part["length"].cast("int"))))
    read = windows.select("conv_id", F.struct(
        "window", F.transform(pieces, turn).alias("turns"), learnt.alias("learnt"),
        F.length("text").cast("long").alias("characters")).alias("part"))
    parts = read.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return parts.select("conv_id", F.flatten("parts.turns").alias("turns"),
                        F.flatten("parts.learnt").alias("learnt"),
                        F.aggregate("parts.characters", F.lit(0).cast("long"),
                                    lambda a, b: a + b).alias("characters"))


def window_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read the windows back and return checksums of what they hold.

    conv_id, n_turns, turns_sha256 (role and text of each turn, each with a line
    feed), loss_chars and loss_sha256 (all learnt texts on end), formatted_chars.
    """
    read = read_windows(format_windows(turns))
    learnt = F.array_join("learnt", "")
    whole = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(whole, 256).alias("turns_sha256"),
                       F.length(learnt).cast("long").alias("loss_chars"),
                       F.sha2(learnt, 256).alias("loss_sha256"),
                       F.col("characters").alias("formatted_chars"))
