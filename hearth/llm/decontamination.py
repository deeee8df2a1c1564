"""Documents that contain benchmark items, also edited or paraphrased ones.

A copy that still counts keeps a certain share of its item's words. So of the item's rarest
words, a few more than a copy may lack, it holds at least those few. These words are the
seeds; a passage that holds enough of an item's seeds is scored by Smith-Waterman alignment.
No copy is missed, and phrases that many items and documents share bring none together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.tables import documents, written
from hearth.llm.words import LETTERS, chunks, hash_words
from hearth.session import configure

#: Points for an equal word, a differing word and a skipped word.
EQUAL, DIFFERENT, SKIPPED = 2, -1, -1
#: Share of the points of a perfect copy from which a passage counts as a copy.
MIN_SCORE = 0.6
MIN_WORDS = 3
#: Share of an item's words that must be found among its seeds before a passage is aligned.
SEEDS_ASKED = 0.15
#: So many items are held by every task at once; more take further passes over the documents.
ITEMS_AT_ONCE = 20_000
#: Bits of the table of word hashes that every task holds (2 MB, whatever the items' number).
FILTER_BITS = 24

_FOUND = "doc_id long, item_id long, score double, end_word long"


def item_words(items: DataFrame) -> DataFrame:
    """item_id and its word hashes."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words_of = []
            for _, _, data, starts in chunks(batch.column(1)):
                words, text_words, _ = hash_words(data, starts, LETTERS)
                words_of += [words[a:b].view(np.int64) for a, b in zip(text_words[:-1], text_words[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words_of, pa.list_(pa.int64()))],
                                             names=["item_id", "words"])

    return items.select(F.col("item_id").cast("long"), "text").mapInArrow(split, "item_id long, words array<long>")


def _cells(words: np.ndarray) -> np.ndarray:
    return (words.view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def bit_table(words: DataFrame) -> np.ndarray:
    """One bit for each value of the first FILTER_BITS bits of the column ``word``, packed in bytes."""
    place = F.shiftrightunsigned("word", 64 - FILTER_BITS)
    cells = (words.groupBy(F.shiftright(place, 6).alias("cell"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(word, {64 - FILTER_BITS})"
                                  " & 63 as int))")).alias("bits")).toArrow())
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return table.view(np.uint8)


def word_counts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """How often each of the ``wanted`` words occurs in all documents: word, count."""
    packed = bit_table(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(packed, bitorder="little")
        for batch in batches:
            for _, _, data, starts in chunks(batch.column(0)):
                words, _, _ = hash_words(data, starts, LETTERS)
                found, times = np.unique(words[bits[_cells(words)] > 0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)],
                                                 names=["word", "count"])

    return docs.select("text").mapInArrow(count, "word long, count long").groupBy("word").agg(
        F.sum("count").alias("count")).join(wanted, "word", "left_semi")


@dataclass
class Seeds:
    """The rarest words of some items, in the order of their hashes."""

    ids: np.ndarray       # of the items
    words: list[np.ndarray]
    asked: np.ndarray     # seeds that a copy must hold
    width: np.ndarray     # words that a copy may span
    hashes: np.ndarray    # seed words, each once
    begins: np.ndarray    # where the owners of each seed word begin
    owners: np.ndarray    # numbers of the items with the seed word
    times: np.ndarray     # how often it counts there

    @classmethod
    def of(cls, ids: list[int], words: list[np.ndarray], counts: list[np.ndarray]) -> Seeds:
        lengths = np.array([len(w) for w in words])
        asked = np.maximum(1, (SEEDS_ASKED * lengths).astype(int))
        # A copy may lack this many words and still reach MIN_SCORE.
        lacking = np.array([n - math.ceil(MIN_SCORE * n - 1e-9) for n in lengths.tolist()])
        rarest = [w[np.argsort(c, kind="stable")[:n]] for w, c, n in zip(words, counts, lacking + asked)]
        pairs = np.array([np.concatenate(rarest), np.repeat(np.arange(len(ids)), [len(r) for r in rarest])])
        (flat, owners), times = np.unique(pairs, axis=1, return_counts=True)
        hashes, begins = np.unique(flat, return_index=True)
        width = (lengths * (1 + EQUAL * (1 - MIN_SCORE) / -SKIPPED)).astype(int) + 1
        return cls(np.array(ids), words, asked, width, hashes, np.append(begins, len(flat)), owners, times)

    def passages(self, words: np.ndarray, text_words: np.ndarray, bits: np.ndarray) -> Iterator[tuple[int, ...]]:
        """Text, item, and first and end word of each passage that holds enough of the item's seeds.

        Passages are twice as wide as a copy and begin at every multiple of its width.
        """
        places = np.flatnonzero(bits[_cells(words)])
        seed = np.searchsorted(self.hashes, words[places])
        known = self.hashes[np.minimum(seed, len(self.hashes) - 1)] == words[places]
        places, seed = places[known], seed[known]
        counts = self.begins[seed + 1] - self.begins[seed]
        link = np.repeat(self.begins[seed] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        place, item = np.repeat(places, counts), self.owners[link]
        text = np.searchsorted(text_words, place, "right") - 1
        block = (place - text_words[text]) // self.width[item]
        text, item, link = np.tile(text, 2), np.tile(item, 2), np.tile(link, 2)
        block = np.concatenate([block, block - 1])
        order = np.lexsort((link, block, item, text))
        text, item, block, link = text[order], item[order], block[order], link[order]
        fresh = np.append(True, (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(block) != 0))[:len(text)]
        first = np.flatnonzero(fresh)
        if not len(first):
            return
        once = fresh | np.append(True, np.diff(link) != 0)  # a repeated word counts once
        enough = np.add.reduceat(self.times[link] * once, first) >= self.asked[item[first]]
        for t, i, b in zip(*[column[first[enough]].tolist() for column in (text, item, block)]):
            begin = text_words[t] + max(0, b) * self.width[i]
            yield t, i, begin, min(text_words[t + 1], text_words[t] + (b + 2) * self.width[i])


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Smith-Waterman: the best local alignment's share of a perfect copy, and its last word."""
    steps = np.arange(len(passage) + 1) * SKIPPED
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        fresh = np.maximum(row + SKIPPED, 0)
        fresh[1:] = np.maximum(fresh[1:], row[:-1] + np.where(passage == word, EQUAL, DIFFERENT))
        row = np.maximum.accumulate(fresh - steps) + steps
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best / (EQUAL * max(1, len(item))), end


def may_hold(item: np.ndarray, passage: np.ndarray) -> bool:
    """Whether enough of the item's words stand in the passage, in any order, for MIN_SCORE."""
    return np.isin(item, passage).sum() >= MIN_SCORE * len(item)


def copies(docs: DataFrame, seeds: Seeds) -> DataFrame:
    """The passages of all documents that reach MIN_SCORE: doc_id, item_id, score, end_word."""
    shared = docs.sparkSession.sparkContext.broadcast(seeds)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = shared.value
        bits = np.zeros(1 << FILTER_BITS, bool)
        bits[_cells(seeds.hashes)] = True
        for batch in batches:
            found = []
            for row, _, data, starts in chunks(batch.column(1)):
                words, text_words, _ = hash_words(data, starts, LETTERS)
                words = words.view(np.int64)
                for text, item, begin, end in seeds.passages(words, text_words, bits):
                    if may_hold(seeds.words[item], words[begin:end]):
                        score, last = align(seeds.words[item], words[begin:end])
                        if score >= MIN_SCORE:
                            found.append((row + text, seeds.ids[item], score, begin - text_words[text] + last))
            if found:
                rows, items, scores, ends = map(list, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()),
                     pa.array(scores, pa.float64()), pa.array(ends, pa.int64())],
                    names=["doc_id", "item_id", "score", "end_word"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, _FOUND)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Each document and benchmark item it holds a copy of, also an edited one.

    Returns doc_id, item_id, score (1 for an exact copy) and end_word (the number
    of the document's word at which the best copy ends). Case and punctuation do
    not matter. Null and empty texts match nothing, nor do items of fewer than
    MIN_WORDS words. Rows without an id are left out, and repeated rows count once.
    """
    items = written(item_words(items.filter("item_id is not null")).filter(F.size("words") >= MIN_WORDS).distinct(),
                    "benchmark_items")
    docs = docs.filter("doc_id is not null")
    places = items.select("item_id", "words", F.posexplode("words").alias("place", "word"))
    counts = written(word_counts(docs, places.select("word").distinct()), "benchmark_words")
    # Each item's words beside their counts, in the item's order.
    counted = written(
        places.join(counts, "word", "left").groupBy("item_id", "words").agg(
            F.array_sort(F.collect_list(F.struct("place", F.coalesce("count", F.lit(0)).alias("count")))).alias("counts"))
        .select("item_id", "words", "counts.count"), "benchmark_seeds")
    parts = counted.count() // ITEMS_AT_ONCE + 1
    found = docs.sparkSession.createDataFrame([], _FOUND)
    for part in range(parts):
        table = counted.filter(F.pmod(F.xxhash64("item_id", "words"), F.lit(parts)) == part).toArrow()
        if len(table):
            columns = [[np.array(value, np.int64) for value in table[name].to_pylist()] for name in ("words", "count")]
            found = found.unionByName(copies(docs, Seeds.of(table["item_id"].to_pylist(), *columns)))
    return (found.groupBy("doc_id", "item_id").agg(F.max(F.struct("score", "end_word")).alias("best"))
            .select("doc_id", "item_id", "best.score", "best.end_word"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of benchmark items in the corpus."""
    return find_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def drop_leaking_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no copy of a benchmark item, with all their columns."""
    configure(spark)
    leaking = written(find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
                      .select("doc_id").distinct(), "leaking_documents")
    return docs.join(leaking, "doc_id", "left_anti").select(*docs.columns)
