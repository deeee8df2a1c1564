import numpy as np
import pytest
from pyspark.sql import functions as F

from hearth.llm import negatives
from hearth.llm.negatives import mine_hard_negatives


def brute_force(rows, is_anchor):
    points = {(i, label, tuple(int(np.floor(256 * c)) for c in v)) for i, label, v in rows
              if i is not None and label is not None and v and all(c is not None and np.isfinite(c) for c in v)}
    found = []
    for anchor, own, x in points:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(x, y)), i, label) for i, label, y in points if i != anchor)
        for s, positive, _ in [p for p in scored if p[2] == own][:5]:
            fitting = [(n, -t) for t, n, label in scored if label != own and -30 * s <= -100 * t <= -90 * s]
            found += [(anchor, positive, rank + 1, n, -s, t) for rank, (n, t) in enumerate(fitting[:10])]
    return sorted(found)


@pytest.mark.parametrize("bucket_rows", [16, 4096])
def test_negatives_equal_those_of_a_full_comparison(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(negatives, "BUCKET_ROWS", bucket_rows)
    random = np.random.default_rng(3)
    centres = random.standard_normal((6, 8))
    labels = random.choice(6, 700, p=[0.5, 0.1, 0.1, 0.1, 0.1, 0.1])  # one label holds half of all rows
    vectors = (centres[labels // 2] + 0.5 * random.standard_normal((700, 8))) * random.choice([0.1, 1, 3], (700, 1))
    vectors[100:140] = vectors[100]  # ties
    rows = [(i, int(label), v.tolist()) for i, (label, v) in enumerate(zip(labels, vectors))]
    rows += rows[:20] + [(None, 1, [1.0] * 8), (9000, None, [1.0] * 8), (9010, 1, None), (9020, 1, [None] * 8),
                         (9030, 1, [float("nan")] * 8), (9040, 2, [0.0] * 8), (9050, 77, [1.0] * 8), (9060, 2, [])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("rank", F.lit("x"))
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = brute_force(rows, lambda i: i % 10 == 0)
    assert len(expected) > 1000 and sorted(map(tuple, got.collect())) == expected


def test_no_embeddings(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert mine_hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0
