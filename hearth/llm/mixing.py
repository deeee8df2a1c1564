"""Mix document sources to temperature-scaled weights.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources equal) and 1 (as they come). The exponent is the smallest one that
respects a limit on repetition and, if given, on the entropy of the weights.
Each source then fills its part of the token budget by going through seeded
permutations of its blocks of documents, as often as it takes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.tables import documents, written
from hearth.session import configure

#: No source is gone through more often than this, counted against the least repeated one.
MAX_REPEATS = 2.0
BLOCK_DOCUMENTS = 4096
#: Each pass over the sources narrows the exponent's interval to one of so many parts.
PARTS = 32
PASSES = 5


def count_tokens(text: str) -> Column:
    """Words separated by blanks; 0 for null and empty texts."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fit_exponent(sources: DataFrame, max_repeats: float, max_entropy: float | None = None) -> float:
    """Bisect for the smallest exponent whose weights keep within both limits.

    Repetition is how often the most repeated source is gone through while the
    least repeated one is gone through once. Both limits are met ever better as
    the exponent grows; where even 1 breaks the entropy limit, the answer is 1.
    """
    low, high = 0.0, 1.0
    share = F.log("share")
    for _ in range(PASSES):
        tried = [low + (high - low) * i / PARTS for i in range(PARTS + 1)]
        sums = sources.agg(
            (F.max(share) - F.min(share)).alias("spread"),
            *[F.sum(F.exp(a * share)).alias(f"z{i}") for i, a in enumerate(tried)],
            *[F.sum(F.exp(a * share) * share).alias(f"s{i}") for i, a in enumerate(tried)]).first()
        if sums["spread"] is None:
            return 1.0

        def within(i: int) -> bool:
            repeats = math.exp((1 - tried[i]) * sums["spread"])
            entropy = math.log(sums[f"z{i}"]) - tried[i] * sums[f"s{i}"] / sums[f"z{i}"]
            return repeats <= max_repeats and (max_entropy is None or entropy <= max_entropy)

        first = next((i for i in range(PARTS + 1) if within(i)), PARTS)
        low, high = tried[max(0, first - 1)], tried[first]
    return high


def mix_sources(docs: DataFrame, max_repeats: float = MAX_REPEATS, max_entropy: float | None = None,
                budget: float | None = None, seed: int = 0) -> DataFrame:
    """The mixture's order: doc_id, source, n_tokens, weight, pass and position.

    Sorting by position (from 0 to 1) interleaves the sources at their weights
    from beginning to end. ``budget`` is the mixture's length in tokens; without
    it, the mixture is as long as it takes to use every document at least once. A
    null source is a source of its own. Documents without tokens cost nothing and
    go along with their block. Repeated rows (equal doc_id and source) count once.
    """
    counted = written(docs.select("doc_id", "source", count_tokens("text").alias("n_tokens"))
                      .groupBy("doc_id", "source").agg(F.max("n_tokens").alias("n_tokens")),
                      "document_tokens")
    sources = counted.groupBy("source").agg(
        F.greatest(F.sum("n_tokens"), F.lit(1)).alias("held"), F.count("*").alias("documents"))
    total = sources.agg(F.sum("held")).first()[0] or 1
    sources = written(sources.withColumn("share", F.col("held") / total), "source_shares")
    exponent = fit_exponent(sources, max_repeats, max_entropy)
    raised = F.pow("share", F.lit(exponent))
    norm, longest = sources.agg(F.sum(raised), F.max(F.col("held") / raised)).first()
    length = budget or (longest or 1) * (norm or 1)
    quotas = written(sources.select(
        F.col("source").alias("from"), "held", (raised / (norm or 1)).alias("weight"),
        F.ceil(F.col("documents") / BLOCK_DOCUMENTS).alias("blocks"),
        F.round(raised / (norm or 1) * length).alias("quota")), "source_quotas")

    dealt = written(
        counted.join(quotas, F.col("source").eqNullSafe(F.col("from")))
        .withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "blocks"))
        .select("doc_id", "source", "n_tokens", "block"), "dealt_documents")
    filled = F.col("pass") * F.col("held")
    # Documents without tokens may come after the last token of a source that is used up once.
    whole_pass = (F.col("pass") == 0) & (F.col("quota") >= F.col("held"))
    blocks = (dealt.groupBy("source", "block").agg(F.sum("n_tokens").alias("block_tokens"))
              .join(quotas, F.col("source").eqNullSafe(F.col("from")))
              .withColumn("pass", F.explode(F.sequence(
                  F.lit(0).cast("long"), F.greatest(F.ceil(F.col("quota") / F.col("held")), F.lit(1)) - 1)))
              .withColumn("before", filled + F.coalesce(F.expr(
                  f"sum(block_tokens) over (partition by source, pass order by xxhash64({seed}, pass, block),"
                  " block rows between unbounded preceding and 1 preceding)"), F.lit(0)))
              .filter((F.col("before") < F.col("quota")) | whole_pass)
              .select(F.col("source").alias("from"), F.col("block").alias("of_block"), "pass",
                      "before", "held", "quota", "weight"))
    return (dealt.join(blocks, F.col("source").eqNullSafe(F.col("from"))
                       & (F.col("block") == F.col("of_block")))
            .withColumn("start", F.col("before") + F.coalesce(F.expr(
                f"sum(n_tokens) over (partition by source, pass, block order by xxhash64({seed}, pass, doc_id),"
                " doc_id rows between unbounded preceding and 1 preceding)"), F.lit(0)))
            .filter((F.col("start") < F.col("quota")) | whole_pass)
            .select("doc_id", "source", "n_tokens", "weight", "pass",
                    (F.col("start") / F.col("quota")).alias("position")))


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The mixture of the whole corpus."""
    return mix_sources(documents(spark, folder))


def mix_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in mixture order: their columns with pass and position beside them."""
    configure(spark)
    order = written(mix_sources(docs).select(F.col("doc_id").alias("mixed_id"),
                                             F.col("source").alias("mixed_source"),
                                             "pass", "position"), "mixture")
    docs = docs.drop("pass", "position")
    return docs.join(order, docs["doc_id"].eqNullSafe(order["mixed_id"])
                     & docs["source"].eqNullSafe(order["mixed_source"])).select(
        *[docs[c] for c in docs.columns], "pass", "position")
