"""Fingerprint groups against all-pairs comparison, and components against a plain search."""

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import Row

from hearth.llm import components, simhash
from hearth.llm.components import connect
from hearth.llm.tables import written

# Made-up texts: copies, near copies, empty and wordless ones, and one very long word.
BASE = " ".join(f"word{i % 37}x{i}" for i in range(400))
TEXTS = [(1, BASE), (2, BASE), (3, BASE.replace("word5x5 ", "other ")), (4, BASE.upper()), (5, None),
         (6, ""), (7, " \t\n"), (8, "one"), (9, "one two"), (10, "one two three four"), (11, "x" * 50_000),
         (12, BASE + " tail"), (1, BASE), (None, "one two three four"), (13, "é ü a b")]


def brute_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != root[b]
            root[a] = root[b] = low
    return root


@pytest.mark.parametrize("block", [256, 1])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK_PRINTS", block)
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in TEXTS],
                                 "doc_id long, text string, print string, component_id int")
    rows = simhash.near_duplicates(docs).collect()
    prints = {brute_print(t) for _, t in TEXTS}
    links = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2]
    roots = brute_groups(prints, links)
    first = {}
    for doc, text in TEXTS:
        if doc is not None:
            root = roots[brute_print(text)]
            first[root] = min(first.get(root, doc), doc)
    expected = sorted((str(d), f"{brute_print(t):016x}", first[roots[brute_print(t)]]) for d, t in TEXTS)
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in rows) == expected


def test_crowded_blocks_lose_no_link(spark, monkeypatch):
    rng = np.random.default_rng(1)
    prints = sorted({int(f"{i:012b}", 2) ^ (int(rng.integers(4)) << 40) for i in range(0, 4096, 7)})
    monkeypatch.setattr(simhash, "BLOCK_PRINTS", 8)
    links = simhash.linked_prints(spark.createDataFrame([(p,) for p in prints], "print long"))
    roots = {r.node: r.root for r in connect(links).collect()}
    pairs = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2]
    assert {p: roots.get(p, p) for p in prints} == brute_groups(prints, pairs)


def test_long_chain_and_empty_graph(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(None, 3), (70, 70)], "a long, b long")
    assert {(r.node, r.root) for r in connect(chain).collect()} == {(i, 0) for i in range(61)}
    assert connect(chain.filter("a < 0")).count() == 0


def test_long_chains_join_in_few_steps(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(components, "written", lambda frame, name: steps.append(name) or written(frame, name))
    order = [0, *range(400, 0, -1)]
    chain = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {(r.node, r.root) for r in components.connect(chain).collect()} == {(i, 0) for i in range(401)}
    assert steps.count("joined_roots") <= 12


def test_repeated_rows_go(spark, tmp_path):
    rows = [(1, BASE, "s"), (1, BASE, "s"), (None, BASE, "s"), (None, BASE, "s"), (2, BASE, "s"), (2, "another text", "s"),
            (None, "third text of words", "s"), (None, "third text of words", "s")]
    kept = simhash.drop_near_duplicates(
        spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), str(tmp_path)).collect()
    assert sorted(map(str, kept)) == sorted(
        str(Row(doc_id=i, text=t, source="s")) for i, t in [(1, BASE), (2, "another text"), (None, "third text of words")])


def test_one_document_of_each_group_stays(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, "s") for i, t in TEXTS if i != 1] + [(1, BASE, "s")],
                                 "doc_id long, text string, source string")
    kept = simhash.drop_near_duplicates(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {1, 5, 8, 10, 11}
    assert {r.doc_id for r in kept.collect()}.isdisjoint({None, 2, 3, 4, 6, 7})
    assert simhash.near_duplicates(docs.filter("doc_id < 0")).count() == 0
