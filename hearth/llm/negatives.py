"""Hard negatives: rows of another label that lie nearly as close to an anchor as its positives.

All searches are for the largest inner products. Vectors lie in buckets of one label and
similar length. A bucket keeps, for every coordinate, its rows in the order of that
coordinate. To reach a wanted product, a row's direction must fall into a narrow range on
each coordinate that is large in the anchor; the rows within those ranges are the only
ones whose product is computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.tables import written
from hearth.llm.vectors import matrix, whole_vectors

BUCKET_ROWS = 4096
ANCHOR_ROWS = 1024
#: Buckets are dealt to shelves of about this many rows; anchors visit every shelf.
SHELF_ROWS = 1 << 18
#: Coordinates of an anchor whose ranges are intersected.
FOCUS = 4
#: Products below this are exact in a double.
EXACT = 2.0 ** 53
LEAST, MOST = -(1 << 62), 1 << 62

_BUCKET = ("label int, bucket long, length double, rows int, ids binary, vectors binary, lows binary, "
           "highs binary, orders binary")
_FOUND = "anchor_id long, place int, id long, score long"


def bucketed(rows: DataFrame, most: int, sort: bool) -> DataFrame:
    """Pack rows of one label and similar length together, at most ``most`` in a bucket.

    ``rows`` has id, label, x, length, and lows and highs (the ranges of products wanted by
    an anchor). Rows that repeat the one before them are left out. With ``sort`` each
    bucket holds its rows' order along every coordinate.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] | None = None

        def bucket(part: dict[str, np.ndarray]) -> pa.RecordBatch:
            x = part["x"]
            orders = np.argsort(x / np.maximum(part["length"], 1e-300)[:, None], axis=0).T.astype(np.int16)
            values = [int(part["label"][0]), int(part["id"][0]), float(part["length"].max()), len(x),
                      part["id"].tobytes(), x.tobytes(), part["lows"].tobytes(), part["highs"].tobytes(),
                      np.ascontiguousarray(orders).tobytes() if sort else b""]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(values, [pa.int32(), pa.int64(), pa.float64(), pa.int32(),
                                                           *[pa.binary()] * 5])],
                names=["label", "bucket", "length", "rows", "ids", "vectors", "lows", "highs", "orders"])

        for batch in batches:
            if not len(batch):
                continue
            new = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in ("id", "label", "length")}
            new |= {name: matrix(batch.column(name)) for name in ("x", "lows", "highs")}
            held = new if held is None else {k: np.concatenate([held[k], new[k]]) for k in new}
            again = (np.diff(held["id"]) == 0) & (np.diff(held["label"]) == 0) & (np.diff(held["x"], axis=0) == 0).all(axis=1)
            held = {k: v[np.append(True, ~again)] for k, v in held.items()}
            while len(held["id"]):
                end = int(np.searchsorted(held["label"], held["label"][0], "right"))
                if end == len(held["id"]) and end <= most:
                    break
                yield bucket({k: v[:min(end, most)] for k, v in held.items()})
                held = {k: v[min(end, most):] for k, v in held.items()}
        if held is not None and len(held["id"]):
            yield bucket(held)

    order = ["label", F.desc("length"), "id", "x"]
    return (rows.select("id", "label", "x", "length", "lows", "highs").repartitionByRange(*order)
            .sortWithinPartitions(*order).mapInArrow(pack, _BUCKET))


def best_in_bucket(anchors: dict, bucket: dict, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The bucket's ``k`` best rows of every anchor and range: anchor, number of the range, ids, products.

    Higher products come first, then smaller ids. An anchor never finds itself.
    """
    ids = np.frombuffer(bucket["ids"], np.int64)
    x = np.frombuffer(bucket["vectors"], np.int64).reshape(len(ids), -1)
    orders = np.frombuffer(bucket["orders"], np.int16).reshape(-1, len(ids))
    own = np.frombuffer(anchors["ids"], np.int64)
    queries = np.frombuffer(anchors["vectors"], np.int64).reshape(len(own), -1)
    lows = np.frombuffer(anchors["lows"], np.int64).reshape(len(own), -1)
    highs = np.frombuffer(anchors["highs"], np.int64).reshape(len(own), -1)
    if bucket["length"] * anchors["length"] < EXACT:
        x, queries = x.astype(float), queries.astype(float)
    lengths = np.linalg.norm(x.astype(float), axis=1)
    directions = x / np.maximum(lengths, 1e-300)[:, None]
    sorted_values: dict[int, np.ndarray] = {}
    for place, query in enumerate(queries):
        least = lows[place].min()
        size = float(np.linalg.norm(query.astype(float)))
        reach = size * bucket["length"] * (1 + 1e-9)
        if least > reach:
            continue
        rows = np.arange(len(ids))
        if least > 0:
            cosine = least / reach
            for step, axis in enumerate(np.argsort(-np.abs(query))[:FOCUS].tolist()):
                along = query[axis] / size
                slack = np.sqrt(max(0.0, (1 - cosine * cosine) * (1 - along * along))) + 1e-9
                low, high = along * cosine - slack, along * cosine + slack
                # Directions nearer to the anchor than the cosine asks for reach further out.
                high = 1.0 if along >= cosine else high
                low = -1.0 if along <= -cosine else low
                if step:
                    values = directions[rows, axis]
                    rows = rows[(values >= low) & (values <= high)]
                else:
                    if axis not in sorted_values:
                        sorted_values[axis] = directions[orders[axis], axis]
                    a, b = np.searchsorted(sorted_values[axis], [low, high + 1e-12])
                    rows = orders[axis, a:b]
        scores = (x[rows] @ query).astype(np.int64)
        able = (scores >= least) & (ids[rows] != own[place])
        rows, scores = rows[able], scores[able]
        for number, (low, high) in enumerate(zip(lows[place].tolist(), highs[place].tolist())):
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            if len(inside) > k:
                inside = inside[scores[inside] >= -np.partition(-scores[inside], k - 1)[k - 1]]
            if len(inside):
                inside = inside[np.lexsort((ids[rows[inside]], -scores[inside]))][:k]
                yield (np.full(len(inside), own[place]), np.full(len(inside), number, np.int32),
                       ids[rows[inside]], scores[inside])


def search(anchors: DataFrame, buckets: DataFrame, shelves: int, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of each anchor and range: anchor_id, place (of the range), id, score, rank."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                found = list(best_in_bucket(pair["anchors"], pair["bucket"], k))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                     names=["anchor_id", "place", "id", "score"])

    left = anchors.select(F.struct("label", "length", "ids", "vectors", "lows", "highs").alias("anchors"),
                          F.explode(F.sequence(F.lit(0), F.lit(shelves - 1))).alias("shelf"))
    right = buckets.select(F.struct("label", "length", "ids", "vectors", "orders").alias("bucket"),
                           F.pmod(F.xxhash64("label", "bucket"), F.lit(shelves)).cast("int").alias("shelf"))
    alike = F.col("anchors.label") == F.col("bucket.label")
    pairs = right.join(left, (left["shelf"] == right["shelf"]) & (alike if same_label else ~alike))
    ranked = pairs.select("anchors", "bucket").mapInArrow(find, _FOUND).withColumn("rank", F.expr(
        "row_number() over (partition by anchor_id, place order by score desc, id)"))
    return ranked.filter(F.col("rank") <= k)


def raised(anchors: DataFrame, buckets: DataFrame, shelves: int, same_label: bool, k: int) -> DataFrame:
    """The anchors with each range cut off below the ``k``-th best row of a few ``buckets``."""
    floors = (search(bucketed(anchors, ANCHOR_ROWS, False), buckets, shelves, same_label, k)
              .filter(F.col("rank") == k).groupBy(F.col("anchor_id").alias("id"))
              .agg(F.map_from_entries(F.collect_list(F.struct("place", "score"))).alias("floors")))
    return anchors.join(floors, "id", "left").withColumn("lows", F.transform(
        "lows", lambda low, place: F.greatest(low, F.col("floors")[place.cast("int")]))).drop("floors")


def tenth(value: Column) -> Column:
    """A whole number divided by ten and rounded down."""
    return ((value - F.pmod(value, F.lit(10))) / 10).cast("long")


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low: int = 3, high: int = 9, scale: int = 256) -> DataFrame:
    """The best rows of another label for every anchor and each of its positives.

    ``rows`` has vec_id, label and embedding; ``is_anchor`` says which of them are anchors.
    Embeddings become whole numbers (see ``whole_vectors``), and a row's score is its inner
    product with the anchor. An anchor's positives are the best ``positives`` other rows of its
    label. For each, the best ``negatives`` rows of other labels count whose score lies
    between ``low`` and ``high`` tenths of the positive's. Equal scores are
    ordered by vec_id. Returns anchor_id, positive_id, rank, negative_id, positive_score
    and negative_score.

    Rows without id, label or complete embedding take no part, and rows that repeat an id
    with the same label and embedding count once. Positives of negative score have no negatives.
    """
    points = written(whole_vectors(rows.filter("vec_id is not null and label is not null").select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("int").alias("label"), "embedding",
        is_anchor.alias("is_anchor")), scale).withColumn(
            "length", F.sqrt(F.aggregate("x", F.lit(0.0), lambda a, v: a + v.cast("double") * v))), "points")

    def ranged(frame: DataFrame, lows: Column, highs: Column) -> DataFrame:
        return frame.select("id", "label", "x", "length", lows.alias("lows"), highs.alias("highs"))

    none = F.array(F.lit(0).cast("long"))
    buckets = written(bucketed(ranged(points, none, none), BUCKET_ROWS, True), "buckets")
    shelves = points.count() // SHELF_ROWS + 1
    longest = buckets.groupBy("label").agg(F.max_by("bucket", "length").alias("bucket"), F.max("length").alias("length"))
    first = buckets.join(longest.select("label", "bucket"), ["label", "bucket"], "left_semi")
    anchors = ranged(points.filter("is_anchor"), F.array(F.lit(LEAST)), F.array(F.lit(MOST)))
    anchors = written(raised(anchors, first, shelves, True, positives), "anchors")
    near = written(search(bucketed(anchors, ANCHOR_ROWS, False), buckets, shelves, True, positives), "positives")

    # Two buckets of different labels give every anchor one of another label.
    two = longest.orderBy(F.desc("length"), "label").limit(2)
    first = buckets.join(two.select("label", "bucket"), ["label", "bucket"], "left_semi")
    score = F.when(F.col("score") >= 0, F.col("score"))
    ranges = near.groupBy("anchor_id").agg(*[
        F.max(F.when(F.col("rank") == place + 1, score)).alias(f"score{place}") for place in range(positives)])
    scores = [F.col(f"score{place}") for place in range(positives)]
    anchors = ranged(anchors.drop("lows", "highs").join(ranges, anchors["id"] == ranges["anchor_id"]),
                     F.array(*[F.coalesce(-tenth(-low * s), F.lit(MOST)) for s in scores]),
                     F.array(*[F.coalesce(tenth(high * s), F.lit(LEAST)) for s in scores]))
    anchors = written(raised(anchors, first, shelves, False, negatives), "anchors")
    far = search(bucketed(anchors, ANCHOR_ROWS, False), buckets, shelves, False, negatives)
    near = near.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"),
                       F.col("score").alias("positive_score"))
    return far.join(near, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
