"""Toxic documents: a lexicon matched with misspellings, weighed by context.

The lexicon is a trie. Its product with the Levenshtein automaton of one edit is
turned into one deterministic table, so that all words of a batch are matched
together, one letter per step. Each match is then weighed in its context: terms
that stand in quotation marks count as quotation, and terms that pile up within a
window count as abuse.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BooleanType, DoubleType

from hearth.llm.labels import is_held_out, labelled_sample
from hearth.llm.tables import documents, written

SAMPLE_ROWS = 20_000
TOXIC_SCORE = 0.5
#: Insults known without any labels, with the weight they start from.
KNOWN_TERMS = ["idiot", "moron", "stupid", "loser", "scum", "trash", "clown", "pathetic",
               "worthless", "disgusting", "imbecile", "bastard", "asshole", "bitch", "retard"]
KNOWN_WEIGHT = 3.0
#: Terms shorter than this must match letter for letter.
FUZZY_LETTERS = 5
#: How far apart, in characters, terms still add up, and how far quotation marks reach.
WINDOW = 200
#: A learnt term must be this unlikely (natural log) to fall into toxic documents by chance.
SURPRISE = 14.0
CHUNK_CHARACTERS = 1_000_000
#: Text from an opening quotation mark to the one that closes it, on one line. Apostrophes are no
#: marks, nor is a straight mark behind a letter or digit (inches) an opening one.
QUOTATION = re.compile(
    r"""\"(?<![0-9a-z]\")(?=\S)[^\"\n]*\"|“[^“”\n]*”|„[^„“”\n]*[“”]|”(?<!\S”)(?=\S)[^”\n]*”"""
    r"""|«[^«»\n]*»|»[^«»\n]*«|‘(?<!\w‘)(?:[^‘\n]|(?<=\w)‘(?=\w))*?’(?!\w)""")


@lru_cache(maxsize=1)
def _letter_table() -> np.ndarray:
    """1 for every code point that belongs to words, else 0."""
    return np.fromiter((chr(c).isalnum() for c in range(0x110000)), np.uint8, 0x110000)


@dataclass(frozen=True)
class Automaton:
    """Table of states by symbol; state 0 is dead, state 1 the start; symbol 0 is unused."""

    letters: str
    table: np.ndarray
    weight: np.ndarray
    exact: np.ndarray
    longest: int
    #: Words within one edit of a term that clean documents use: not misspellings.
    ordinary: frozenset[str] = frozenset()

    def symbols(self) -> np.ndarray:
        """The symbol of each code point: 0 outside words, 1 for letters in no term."""
        found = _letter_table().copy()
        for i, letter in enumerate(self.letters):
            found[ord(letter)] = i + 2
        return found


def compile_lexicon(weights: dict[str, float]) -> Automaton:
    """Intersect the trie of the terms with the automaton of at most one edit."""
    children: list[dict[str, int]] = [{}]
    ends: dict[int, str] = {}
    for term in sorted(weights):
        node = 0
        for letter in term:
            if letter not in children[node]:
                children.append({})
                children[node][letter] = len(children) - 1
            node = children[node][letter]
        ends[node] = term

    def follow(state: frozenset, letter: str | None) -> frozenset:
        after = set()
        for node, edits in state:
            if letter in children[node]:
                after.add((children[node][letter], edits))
            if not edits:
                after.add((node, 1))
                for child in children[node].values():
                    after.add((child, 1))
                    if letter in children[child]:
                        after.add((children[child][letter], 1))
        return frozenset(x for x in after if not x[1] or (x[0], 0) not in after)

    letters = "".join(sorted({letter for term in weights for letter in term}))
    place = {letter: i + 2 for i, letter in enumerate(letters)}
    numbers = {frozenset(): 0, frozenset({(0, 0)}): 1}
    rows, weight, exact = [], [], []
    queue = list(numbers)
    for state in queue:
        near = {letter for node, _ in state for child in [node, *children[node].values()]
                for letter in children[child]}
        row = [0] * (len(letters) + 2)
        for letter in [None, *near]:
            after = follow(state, letter)
            if after not in numbers:
                numbers[after] = len(numbers)
                queue.append(after)
            if letter is None:
                row = [numbers[after]] * len(row)
            else:
                row[place[letter]] = numbers[after]
        rows.append(row)
        whole = [weights[ends[n]] for n, edits in state if not edits and n in ends]
        close = [n for n, edits in state if edits]
        close += [c for n, edits in state if not edits for c in children[n].values()]
        close = [weights[ends[n]] for n in close if n in ends and len(ends[n]) >= FUZZY_LETTERS]
        weight.append(max(whole or close, default=0.0))
        exact.append(bool(whole))
    return Automaton(letters, np.array(rows, np.int32), np.array(weight), np.array(exact),
                     max(map(len, weights), default=0))


def find_terms(automaton: Automaton, symbols: np.ndarray, text: str) -> tuple[np.ndarray, ...]:
    """Start, length and final state of every word of ``text`` within one edit of a term."""
    codes = symbols[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    inside = codes > 0
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    fits = lengths <= automaton.longest + 1
    starts, lengths = starts[fits], lengths[fits]
    states, alive = np.ones(len(starts), np.int32), np.arange(len(starts))
    for step in range(automaton.longest + 1):
        alive = alive[(lengths[alive] > step) & (states[alive] > 0)]
        states[alive] = automaton.table[states[alive], codes[starts[alive] + step]]
    hits = np.flatnonzero(automaton.weight[states] > 0)
    return starts[hits], lengths[hits], states[hits]


def are_quoted(text: str, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether each term stands in a quotation whose marks are within WINDOW on either side."""
    spans = [found.span() for found in QUOTATION.finditer(text)] if len(starts) else []
    if not spans:
        return np.zeros(len(starts), bool)
    opened, closed = np.array(spans).T
    at = np.searchsorted(opened, starts, "right") - 1
    before, after = starts - opened[at], closed[at] - (starts + lengths)
    return (at >= 0) & (before <= WINDOW) & (after > 0) & (after <= WINDOW)


def context_scores(automaton: Automaton, texts: pa.Array) -> np.ndarray:
    """Per text: weight of exact, misspelled and quoted terms, and of the worst window (logs)."""
    symbols = automaton.symbols()
    totals = np.zeros((len(texts), 4))

    def weigh(first: int, chunk: list[str]) -> None:
        joined = "\n".join(chunk)
        begins = np.cumsum([0] + [len(t) + 1 for t in chunk])
        starts, lengths, states = find_terms(automaton, symbols, joined)
        owners = np.searchsorted(begins, starts, "right") - 1
        quoted = are_quoted(joined, starts, lengths)
        recent: list[tuple[int, int, float]] = []
        in_window = 0.0
        for start, length, state, owner, in_quotes in zip(
                starts.tolist(), lengths.tolist(), states.tolist(), owners.tolist(), quoted.tolist()):
            if joined[start:start + length] in automaton.ordinary:
                continue
            weight, row = float(automaton.weight[state]), totals[first + owner]
            if in_quotes:
                row[2] += weight
                continue
            row[0 if automaton.exact[state] else 1] += weight
            recent.append((owner, start, weight))
            in_window += weight
            while recent[0][0] != owner or recent[0][1] < start - WINDOW:
                in_window -= recent.pop(0)[2]
            row[3] = max(row[3], in_window)

    chunk, first, size = [], 0, 0
    for i, text in enumerate(texts.to_pylist()):
        chunk.append((text or "").lower())
        size += len(chunk[-1])
        if size > CHUNK_CHARACTERS:
            weigh(first, chunk)
            chunk, first, size = [], i + 1, 0
    if chunk:
        weigh(first, chunk)
    return np.log1p(totals)


def learn_lexicon(sample: DataFrame) -> Automaton:
    """Compile the known terms and the words that labelled toxic documents are rich in.

    Words that resemble a term but occur mostly in clean documents are kept as
    ordinary words, so that they do not pass for misspellings.
    """
    words = sample.select("label", F.explode(F.array_distinct(F.split(
        F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word")).filter(F.length("word") >= 4)
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sum(n for label, n in sizes.items() if label != 1)
    weights = dict.fromkeys(KNOWN_TERMS, KNOWN_WEIGHT)
    if not toxic or not clean:
        return compile_lexicon(weights)
    share = toxic / (toxic + clean)
    counted = written(words.groupBy("word").agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("toxic"), F.count("*").alias("seen")),
        "toxicity_words")
    rate = F.col("toxic") / F.col("seen")
    surprise = (F.col("toxic") * F.log(rate / share) + (F.col("seen") - F.col("toxic"))
                * F.coalesce(F.log((1 - rate) / (1 - share)), F.lit(0.0)))
    for row in counted.filter((rate > 0.5) & (surprise > SURPRISE)).collect():
        weights[row["word"]] = max(0.5, math.log((row["toxic"] + 0.5) / (toxic + 1))
                                   - math.log((row["seen"] - row["toxic"] + 0.5) / (clean + 1)))
    automaton = compile_lexicon(weights)

    @arrow_udf(BooleanType())
    def resembles(found: pa.Array) -> pa.Array:
        starts, _, states = find_terms(automaton, automaton.symbols(), "\n".join(found.to_pylist()))
        begins = np.cumsum([0] + [len(w) + 1 for w in found.to_pylist()])
        close = np.zeros(len(found), bool)
        close[np.searchsorted(begins, starts[~automaton.exact[states]], "right") - 1] = True
        return pa.array(close)

    ordinary = counted.filter(rate <= 0.5).filter(resembles("word")).select("word").collect()
    return replace(automaton, ordinary=frozenset(row["word"] for row in ordinary))


def fit_logistic(rows: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Coefficients (the constant last) by Newton steps; a ridge keeps them finite."""
    rows = np.column_stack([rows, np.ones(len(rows))])
    found = np.zeros(rows.shape[1])
    found[:-1], found[-1] = 1.0, -3.0
    start = found.copy()
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(rows @ found, -30, 30)))
        slope = rows.T @ (labels - chance) - ridge * (found - start)
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + ridge * np.eye(len(found))
        found = found + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return found


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[Automaton, np.ndarray]:
    """Learn terms and context weights from labelled documents outside the held-out fifth."""
    sample = written(labelled_sample(docs, labels, "toxic", SAMPLE_ROWS), "toxicity_sample")
    automaton = learn_lexicon(sample)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = context_scores(automaton, batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.list_(pa.float64())), batch.column(1)],
                names=["weights", "label"])

    table = sample.mapInArrow(measure, "weights array<double>, label int").toArrow()
    rows = np.array(table["weights"].to_pylist()).reshape(len(table), 4)
    return automaton, fit_logistic(rows, table["label"].to_numpy())


def toxicity_score(model: tuple[Automaton, np.ndarray]):
    """A column function from text to the probability that the text is toxic."""
    automaton, coefficients = model

    @arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        drive = context_scores(automaton, texts) @ coefficients[:-1] + coefficients[-1]
        return pa.array(1 / (1 + np.exp(-np.clip(drive, -500, 500))))
    return score


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; labels of the held-out fifth are never read.

    Returns doc_id, held_out, score (0 to 1; null and empty texts score as texts
    without any term) and predicted (1 from a score of TOXIC_SCORE on).
    """
    docs = documents(spark, folder)
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return (docs.select("doc_id", is_held_out("doc_id").alias("held_out"),
                        toxicity_score(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int")))


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that score below TOXIC_SCORE, with all their columns."""
    model = fit_toxicity(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(toxicity_score(model)("text") < TOXIC_SCORE)
