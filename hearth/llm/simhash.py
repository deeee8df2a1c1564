"""Near-duplicate documents by SimHash fingerprints of three-word shingles.

Two fingerprints are linked when at most two of their 64 bits differ, and
documents are near duplicates when a chain of links joins them. Candidate pairs
share half of their bits; each fingerprint's Hamming distances to a table of
reference fingerprints then discard a pair as soon as one of those distances
differs by more than two (the triangle inequality), and only the survivors are
compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from hearth.llm.components import connect
from hearth.llm.tables import documents, written
from hearth.llm.words import mix, text_bytes
from hearth.session import configure

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 2
#: A block of more fingerprints than this is linked through one-bit neighbours instead.
BLOCK_PRINTS = 256
#: Reference fingerprints of the distance table.
PIVOTS = mix(np.arange(1, 25, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
#: With four groups of 16 bits, two differing bits leave at least two groups equal.
GROUP_MASKS = [sum(0xFFFF << (16 * g) for g in pair) for pair in combinations(range(4), 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def fingerprint_bytes(text: bytes) -> bytes:
    """The 8-byte SimHash of one text; zero bytes for a text without words."""
    words = text.lower().split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    digest = xxhash.xxh64_digest
    if len(words) <= SHINGLE_WORDS:
        return digest(joined, HASH_SEED)
    hashes = b"".join([digest(joined[a:b - 1], HASH_SEED)
                       for a, b in zip([0, *ends], ends[SHINGLE_WORDS - 1:])])
    ones = np.zeros(64, np.int64)
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    for i in range(0, len(rows), 65536):
        ones += np.unpackbits(rows[i:i + 65536], axis=1).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * ones > len(rows)).tobytes()


@arrow_udf(LongType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The SimHash of each text as a signed 64-bit number (null texts count as empty)."""
    data, starts = text_bytes(texts)
    data = data.data
    prints = b"".join([fingerprint_bytes(bytes(data[a:b]))
                       for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())])
    return pa.array(np.frombuffer(prints, ">i8").astype(np.int64))


def link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each block of fingerprints, tie every linked one to one of its group."""
    for batch in batches:
        blocks = batch.column(0)
        sizes = np.diff(blocks.offsets.to_numpy())
        prints = blocks.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        ends = np.repeat(np.cumsum(sizes), sizes)
        table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
        left, right = [], []
        rows = np.arange(len(prints))
        for step in range(1, int(sizes.max(initial=1))):
            rows = rows[rows + step < ends[rows]]
            near = np.abs(table[rows] - table[rows + step]).max(axis=1, initial=0) <= MAX_BITS
            pairs = rows[near]
            pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + step]) <= MAX_BITS]
            left.append(pairs)
            right.append(pairs + step)
        if left:
            a, b = np.concatenate(left), np.concatenate(right)
            group = np.arange(len(prints))
            while (group[a] != group[b]).any():
                lower = np.minimum(group[a], group[b])
                np.minimum.at(group, group[a], lower)
                np.minimum.at(group, group[b], lower)
                group = group[group]
            tied = np.flatnonzero(group != np.arange(len(prints)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(prints[tied].view(np.int64)), pa.array(prints[group[tied]].view(np.int64))],
                names=["a", "b"])


def linked_prints(prints: DataFrame) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``print`` that keep every group connected.

    Blocks hold fingerprints with two equal groups of 16 bits. Blocks over
    BLOCK_PRINTS are not compared pairwise: two fingerprints are within two bits
    exactly when some 64-bit value is within one bit of both, and at most 65
    fingerprints lie within one bit of any value.
    """
    keyed = prints.select("print", F.explode(F.array(*[
        F.struct(F.lit(i).alias("masked"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("bits"))
        for i, m in enumerate(GROUP_MASKS)])).alias("block"))
    crowded = written(keyed.groupBy("block").count().filter(F.col("count") > BLOCK_PRINTS)
                      .select("block"), "crowded_blocks")
    pairs = (keyed.join(crowded, "block", "left_anti")
             .groupBy("block").agg(F.collect_list("print").alias("prints"))
             .filter(F.size("prints") > 1).select("prints")
             .mapInArrow(link_blocks, "a long, b long"))
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)).cast("long") for i in range(64)])
    around = (keyed.join(crowded, "block", "left_semi").select("print").distinct()
              .select("print", F.explode(flips).alias("flip"))
              .groupBy(F.col("print").bitwiseXOR(F.col("flip")).alias("middle"))
              .agg(F.collect_list("print").alias("prints")).filter(F.size("prints") > 1)
              .select(F.explode("prints").alias("a"), F.array_min("prints").alias("b"))
              .filter("a != b"))
    return pairs.unionByName(around).distinct()


def digits(value: str | Column) -> Column:
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id of its near-duplicate group.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id. Null
    and empty texts, and texts without words, have fingerprint zero and form one
    group with whatever is within two bits of it. Repeated rows come back as
    often as they came; a null doc_id never names a group unless all its members
    have none. Other columns are ignored.
    """
    prints = written(docs.select("doc_id", fingerprint("text").alias("print")), "fingerprints")
    distinct = written(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")),
                       "distinct_fingerprints")
    groups = connect(linked_prints(distinct))
    named = (distinct.join(groups, distinct["print"] == groups["node"], "left")
             .select("print", "first_id", F.coalesce("root", "print").alias("root")))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = written(named.join(smallest, "root").select("print", "component_id"),
                         "fingerprint_groups")
    return prints.join(components, "print").select("doc_id", digits("print").alias("fingerprint"), "component_id")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the corpus."""
    return near_duplicates(documents(spark, folder))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest doc_id.

    Rows keep all their columns. Repeated rows belong to one group. A row without doc_id stays only
    if its whole group has none; such a group keeps one row for each fingerprint.
    """
    configure(spark)
    near = written(near_duplicates(docs), "near_duplicates")
    # Where several rows have one id or none, the id does not say which of them to keep.
    shared = written(near.groupBy(F.col("doc_id").alias("_id")).count().filter("count > 1 or _id is null").select("_id"),
                     "shared_ids")
    gone = written(near.filter("doc_id != component_id").select(F.col("doc_id").alias("_id")).union(shared).distinct(),
                   "near_copies")
    single = docs.filter("doc_id is not null").join(gone, docs["doc_id"] == gone["_id"], "left_anti")
    groups = near.select(F.col("fingerprint").alias("_print"), F.col("component_id").alias("_group")).distinct()
    several = (docs.join(shared, docs["doc_id"].eqNullSafe(shared["_id"]), "left_semi")
               .withColumn("_print", digits(fingerprint("text"))).join(groups, "_print")
               .filter(F.col("doc_id").eqNullSafe(F.col("_group")))
               .withColumn("_print", F.when(F.col("_group").isNull(), F.col("_print")))
               .dropDuplicates(["_group", "_print"]))
    return single.select(*docs.columns).unionByName(several.select(*docs.columns))
