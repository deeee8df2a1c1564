"""Packing of tokenised documents into as few training sequences as possible.

Documents are dealt to shards of a few thousand pieces. Each shard is packed by a
grouping genetic algorithm: a packing inherits whole well-filled sequences from another,
sequences that hold a piece twice are taken apart, and the pieces that lost their
place go where they fit best. Several islands evolve packings of the same shard, each
a task of its own, and hand their best packing to the next island between eras.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, LongType
from tokenizers import Tokenizer

from hearth.llm.tables import documents, written

SEQUENCE_TOKENS = 2048
SHARD_PIECES = 8192
ISLANDS = 2
ERAS = 2
OFFSPRING = 100
POPULATION = 6
#: A task forgets the ids of all words when it would remember more than this.
KNOWN_WORDS = 1_000_000
#: Every text ends with this id.
END_ID = 0

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds(dict):
    """The ids of words, as bytes of unsigned 32-bit numbers.

    The tokenizer must drop white space and form no token across it.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)

    def learn(self, words: list[str]) -> None:
        """Encode the words that are not known yet, all as one text."""
        new = [word for word in words if word not in self]
        if len(self) + len(new) > KNOWN_WORDS:
            self.clear()
            new = words
        encoded = self.tokenizer.encode(" ".join(new), add_special_tokens=False)
        begins = np.cumsum([0, *[len(word) + 1 for word in new]])
        starts = np.array(encoded.offsets, np.int64).reshape(-1, 2)[:, 0]
        ends = (4 * np.searchsorted(starts, begins)).tolist()
        ids = np.array(encoded.ids, "<u4").tobytes()
        self.update(zip(new, [ids[a:b] for a, b in zip(ends, ends[1:])]))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text (null texts count as empty)."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        self.learn(words)
        ids = [self[word] for word in words]
        sizes = np.array([len(part) // 4 for part in ids], np.int64)
        places = coded.indices.to_numpy()
        counts = sizes[places]
        ends = np.append(0, np.cumsum(counts))
        shift = (np.cumsum(sizes) - sizes)[places] - ends[:-1]
        found = np.frombuffer(b"".join(ids), "<u4")[np.repeat(shift, counts) + np.arange(ends[-1])]
        cuts = ends[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
        for a, b in zip(cuts, cuts[1:]):
            yield found[a:b].tobytes()


@lru_cache(maxsize=1)
def word_ids(vocabulary: str) -> WordIds:
    """One table of words for all tasks that a process runs in turn."""
    return WordIds(vocabulary)


def cut_documents(docs: DataFrame, vocabulary: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's ids in pieces of at most ``most``: doc_id, piece, start, length, ids_crc32.

    ``vocabulary`` is the tokenizer as JSON, of the kind that ``WordIds`` describes, so that a
    text's ids are those of its words on end. Null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(shared.value)
        for batch in batches:
            rows = []
            for row, ids in enumerate(known.encode(batch.column("text"))):
                ids += END_ID.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), 4 * most)):
                    part = ids[at:at + 4 * most]
                    rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            row, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)),
                 pa.array(start), pa.array(length), pa.array(crc)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, places: np.ndarray, most: int) -> np.ndarray:
    """Give every piece without a place (-1) one in the fullest sequence with room, longest first.

    Returns the sequence of each piece, numbered from 0 without gaps.
    """
    placed = places >= 0
    names, packed = np.unique(places[placed], return_inverse=True)
    places = places.copy()
    places[placed] = packed
    room = most - np.bincount(packed, lengths[placed], len(names)).astype(int)
    by_room: list[list[int]] = [[] for _ in range(most + 1)]
    free = 0
    for sequence in np.flatnonzero(room).tolist():
        by_room[room[sequence]].append(sequence)
    for left in np.unique(room[room > 0]).tolist():
        free |= 1 << left
    count = len(names)
    loose = np.flatnonzero(~placed)
    loose = loose[np.argsort(-lengths[loose], kind="stable")]
    chosen = []
    for length in lengths[loose].tolist():
        fitting = free >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            sequence = by_room[left].pop()
            if not by_room[left]:
                free ^= 1 << left
        else:
            left, sequence, count = most, count, count + 1
        chosen.append(sequence)
        left -= length
        if left:
            by_room[left].append(sequence)
            free |= 1 << left
    places[loose] = chosen
    return places


def fullness(lengths: np.ndarray, places: np.ndarray) -> float:
    """Mean squared fill of the sequences: higher for fewer and for more unequal ones."""
    return float(np.square(np.bincount(places, lengths)).mean())


def cross(lengths: np.ndarray, mother: np.ndarray, father: np.ndarray, most: int,
          random: np.random.Generator) -> np.ndarray:
    """The mother's packing with some of the father's well-filled sequences put in whole.

    Her sequences that share a piece with them are taken apart, as are a few that have room.
    """
    fill = np.bincount(father, lengths)
    full = np.flatnonzero(fill >= np.median(fill))
    chosen = random.choice(full, max(1, int(len(full) * random.uniform(0, 0.5))), replace=False)
    given = np.isin(father, chosen)
    fill = np.bincount(mother, lengths)
    broken = (fill < most) & (random.random(len(fill)) < random.uniform(0, 0.3))
    broken[mother[given]] = True
    child = np.where(broken[mother], -1, mother)
    child[given] = father[given] + len(broken)
    return best_fit(lengths, child, most)


def evolve(lengths: np.ndarray, parents: list[np.ndarray], most: int, seed: int) -> np.ndarray:
    """The best packing after OFFSPRING crossings that begin with ``parents``."""
    random = np.random.default_rng(seed)
    crowd = list(parents)
    while len(crowd) < POPULATION:
        # A random part is placed first, so that the first packings differ.
        places = np.full(len(lengths), -1)
        part = np.flatnonzero(random.random(len(lengths)) < 0.1 * len(crowd))
        places[part] = best_fit(lengths[part], places[part], most)
        crowd.append(best_fit(lengths, places, most))
    worth = [fullness(lengths, p) for p in crowd]
    least = -(-int(lengths.sum()) // most)
    for _ in range(OFFSPRING):
        if crowd[int(np.argmax(worth))].max() + 1 <= least:
            break
        pairs = random.integers(len(crowd), size=(2, 2))
        mother, father = (max(pair, key=lambda i: worth[i]) for pair in pairs.tolist())
        child = cross(lengths, crowd[mother], crowd[father], most, random)
        value, worst = fullness(lengths, child), int(np.argmin(worth))
        if value > worth[worst]:
            crowd[worst], worth[worst] = child, value
    return crowd[int(np.argmax(worth))]


@arrow_udf(ArrayType(IntegerType()))
def evolved(lengths: pa.Array, parents: pa.Array, most: pa.Array, seed: pa.Array) -> pa.Array:
    """The sequence of each piece of a shard, bred from the packings in ``parents``."""
    packed = [evolve(np.array(a), [np.array(p) for p in b], c, d % 2 ** 32) for a, b, c, d in
              zip(*[column.to_pylist() for column in (lengths, parents, most, seed)])]
    return pa.array([p.tolist() for p in packed], pa.list_(pa.int32()))


@arrow_udf(ArrayType(LongType()))
def offsets(lengths: pa.Array, places: pa.Array) -> pa.Array:
    """Where each piece begins in its sequence; pieces keep their order."""
    found = []
    for length, place in zip(lengths.to_pylist(), places.to_pylist()):
        order = np.argsort(place, kind="stable")
        ends = np.cumsum(np.array(length)[order])
        place = np.array(place)[order]
        before = np.append(0, ends)[np.searchsorted(place, place)]
        begins = np.empty(len(order), np.int64)
        begins[order] = ends - np.array(length)[order] - before
        found.append(begins.tolist())
    return pa.array(found, pa.list_(pa.int64()))


def pack_pieces(pieces: DataFrame, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a sequence_id and its offset in that sequence.

    ``pieces`` is a stored table with a column length (1 to ``most``) and any others, which
    are kept. Pieces of full length are sequences of their own. The others are dealt to
    shards by their place in the table, so copies cannot crowd one shard.
    """
    full = pieces.filter(F.col("length") == most).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    loose = pieces.filter(F.col("length") < most)
    shards = loose.count() // SHARD_PIECES + 1
    groups = written(
        loose.select(F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)).alias("shard"),
                     F.struct(*pieces.columns).alias("piece"))
        .groupBy("shard").agg(F.collect_list("piece").alias("pieces")), "shards")
    tasks = min(shards * ISLANDS, 4 * pieces.sparkSession.sparkContext.defaultParallelism)
    islands = groups.select(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        F.col("pieces.length").alias("lengths"), F.expr("cast(array() as array<array<int>>)").alias("parents"))
    for era in range(ERAS):
        islands = written(
            islands.repartition(tasks, "shard", "island")
            .withColumn("places", evolved("lengths", "parents", F.lit(most), F.xxhash64("shard", "island", F.lit(era)))),
            "islands")
        # Every island goes on with its own best packing and with that of the island before it.
        heirs = F.array_distinct(F.array("island", (F.col("island") + 1) % ISLANDS))
        best, islands = islands, (
            islands.select("shard", "lengths", "places", F.explode(heirs).alias("island"))
            .groupBy("shard", "island").agg(F.first("lengths").alias("lengths"), F.collect_list("places").alias("parents")))
    best = best.groupBy("shard").agg(
        F.min_by("places", F.struct(F.array_max("places"), "island")).alias("places"))
    packed = (groups.join(best, "shard")
              .withColumn("offsets", offsets("pieces.length", "places"))
              .select("shard", F.explode(F.arrays_zip("pieces", "places", "offsets")).alias("at"))
              .select("at.pieces.*", F.shiftleft("shard", 32).bitwiseOR(F.col("at.places")).alias("sequence_id"),
                      F.col("at.offsets").alias("offset")))
    return packed.unionByName(full)


def pack_documents(docs: DataFrame, vocabulary: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack tokenised documents into as few sequences of at most ``most`` tokens as possible.

    Each document's ids end with id 0. Only documents longer than a sequence are cut. Returns
    one row per piece: doc_id, piece (from 0), start (ids of the document before it),
    length, ids_crc32, sequence_id and offset. A null or empty text is one piece of one
    token; repeated rows are packed as often as they occur, and a null doc_id stays null.
    See ``cut_documents`` for ``vocabulary``.
    """
    return pack_pieces(written(cut_documents(docs, vocabulary, most), "pieces"), most)


def pack_corpus(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack the whole corpus with the word tokenizer of the folder ``tokenizers``."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    return pack_documents(documents(spark, folder), vocabulary)
