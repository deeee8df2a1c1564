import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from hearth.llm.packing import best_fit, evolve, pack_documents


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_best_fit_fills_the_fullest_sequence_with_room():
    lengths = np.array([6, 5, 4, 3, 2])
    assert best_fit(lengths, np.full(5, -1), 10).tolist() == [0, 1, 0, 1, 1]
    assert best_fit(lengths, np.array([7, -1, -1, 3, -1]), 10).tolist() == [1, 0, 1, 0, 0]


def test_evolution_needs_fewer_sequences_than_best_fit():
    random = np.random.default_rng(0)
    first = random.integers(380, 490, 200)
    second = random.uniform(250, (1000 - first) / 2).astype(int)
    lengths = np.concatenate([first, second, 1000 - first - second])  # 200 full sequences of three pieces
    plain = best_fit(lengths, np.full(len(lengths), -1), 1000)
    bred = evolve(lengths, [], 1000, seed=1)
    assert np.bincount(bred, lengths).max() <= 1000
    assert bred.max() < plain.max()


def test_packed_documents_can_be_read_back(spark, vocabulary):
    # Texts are made up for the test; some hold control strings of tokenizers.
    texts = ["It's a <|endoftext|> mark", "", None, "Ünḯcode ΟΔΟΣ 日本語 x", "word " * 5000, "a\x1cb\x85c",
             *["same text here"] * 700, *[f"number {i} " * (i % 90) for i in range(900)]]
    rows = [(i if i % 50 else None, text, 7) for i, text in enumerate(texts)]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length int"), vocabulary, 256).toPandas()
    tokenizer = Tokenizer.from_str(vocabulary)
    expected = []
    for doc_id, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected += [(-1 if doc_id is None else doc_id, at // 256, at, len(ids[at:at + 256]),
                      zlib.crc32(ids[at:at + 256].tobytes())) for at in range(0, len(ids), 256)]
    got["doc_id"] = got["doc_id"].fillna(-1).astype(int)
    assert sorted(got[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == \
        sorted(expected)
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= 256
    assert got.sequence_id.nunique() <= 1.01 * got.length.sum() / 256


def test_no_documents(spark, vocabulary):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
