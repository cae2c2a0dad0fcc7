"""Benchmark passages, ranked search and periodic runs, against plain Python over small rows."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

import pytest

from lumbung.llm import decontamination, periodic_runs, query_blocks, ranked_search

SCHEMA = "doc_id long, text string"
ITEMS = "item_id long, text string"
LOWER = {k: k + 32 for k in range(65, 91)}


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def made_up(random, vocabulary, most):
    return random.choice([" ", ". ", ",\n"]).join(f"{random.choice('WéÈ')}{random.randrange(vocabulary)}" for _ in range(random.randrange(most)))


@pytest.fixture(scope="module")
def rows():
    """Made-up items, and documents around them: with nulls, repeated and null ids, ties and a very long text."""
    random = Random(4)
    items = [(k, made_up(random, 40, 30)) for k in range(30)] + [(30, None), (31, "--"), (32, "w1"), (32, "W1 é2"), (None, "w3 w4")]
    docs = [(k, made_up(random, 40, 60)) for k in range(150)]
    docs += [(200 + k, f"{made_up(random, 40, 9)} {items[k][1]} {made_up(random, 40, 9)}") for k in range(30)]
    docs += [(7, "w1 w1"), (7, "w1 w1"), (None, items[0][1]), (300, None), (301, ""), (302, "?!"), (303, " ".join([items[1][1]] * 3000))]
    return docs, items


@pytest.mark.parametrize("block", [1 << 23, 300])
def test_passages_equal_brute_force(spark, rows, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    docs, items = rows
    docs = [row for row in docs if row[0] != 303]
    expected = []
    for doc_id, text in docs:
        words, found = terms(text), []
        for item_id, item in ((i, terms(t)) for i, t in items):
            least = min(8, len(item)) or math.inf
            for a in range(len(words)):
                for b in range(len(item)):
                    if a and b and words[a - 1] == item[b - 1]:
                        continue
                    size = 0
                    while a + size < len(words) and b + size < len(item) and words[a + size] == item[b + size]:
                        size += 1
                    if size >= least:
                        found.append((a, size, item_id))
        hit = {k for a, size, _ in found for k in range(a, a + size)}
        expected.append((doc_id, text, len(words), sorted(found, key=str), len(hit)))
    table = spark.createDataFrame([(*row, 1) for row in docs], f"{SCHEMA}, passages int")
    got = decontamination.find_passages(table, spark.createDataFrame(items, ITEMS), window=8)
    got = got.withColumn("hit", decontamination.covered_words())
    got = [(r.doc_id, r.text, r.n_words, sorted(map(tuple, r.passages), key=str), r.hit) for r in got.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    clean = decontamination.without_passages(table, spark.createDataFrame(items, ITEMS), 8)
    assert clean.columns == table.columns
    assert clean.count() == sum(not hit for *_, hit in expected)


def brute_ranks(docs, items, limit):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    total, words = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    ranked = []
    for item_id, item in items:
        scores = []
        for doc_id, c in counts:
            length = 50 + 50 * sum(c.values()) * total // max(words, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * length)) for t in set(terms(item)) if c[t])
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id or 0))
        ranked += [(item_id, k + 1, d if known else None, -s) for k, (s, known, d) in enumerate(sorted(scores)[:limit])]
    return sorted(ranked, key=str)


@pytest.mark.parametrize(("block", "cells", "limit"), [(1 << 19, 1 << 23, 5), (300, 1, 50)])
def test_ranks_equal_brute_force(spark, rows, monkeypatch, block, cells, limit):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block)
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    docs, items = rows
    got = ranked_search.rank_documents(spark.createDataFrame(docs, SCHEMA).repartition(3), spark.createDataFrame(items, ITEMS), limit)
    assert sorted(map(tuple, got.collect()), key=str) == brute_ranks(docs, items, limit)


def test_equal_scores_rank_by_id(spark):
    docs = spark.createDataFrame([(k, "same words here") for k in range(500)] + [(900, "others")], SCHEMA)
    got = ranked_search.rank_documents(docs.repartition(5), spark.createDataFrame([(1, "words")], ITEMS), 20)
    assert [r.doc_id for r in got.orderBy("rank").collect()] == list(range(20))


def test_tables_without_rows(spark, rows):
    docs, items = spark.createDataFrame(rows[0][:20], SCHEMA), spark.createDataFrame(rows[1], ITEMS)
    for some, others in ((docs.limit(0), items), (docs, items.limit(0))):
        assert ranked_search.rank_documents(some, others).count() == 0
        found = decontamination.find_passages(some, others)
        assert found.count() == some.count() and found.where("size(passages) > 0").count() == 0
    assert periodic_runs.run_digests(periodic_runs.collapse_runs(docs.limit(0))).count() == 0


def test_query_blocks_hold_every_row_once(spark, rows):
    items = spark.createDataFrame(rows[1], ITEMS)
    blocks = list(query_blocks.query_blocks(items, "item_id", "text", 200))
    assert len(blocks) > 3
    found = [(row["id"], row["text"]) for block in blocks for row in block.to_pylist()]
    assert sorted(found, key=str) == sorted([(i, text or "") for i, text in rows[1]], key=str)


def runs_of(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        begin = 0
        while begin + period < len(words):
            end = begin
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - begin
            if end > begin and length >= max(6, 4 * period):
                found.setdefault((begin, length), period)
            begin = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_brute_force(spark):
    # Made-up texts of few words with periods of all sizes, self-similar ones among them.
    random = Random(9)
    texts = [None, "", " \n", "one", "A a A a A a A a", "A a a a a a a", "x " * 30_000]
    texts += [" ".join(str(bin(k).count("1") % 2) for k in range(600))]
    fibonacci = ["a", "a b"]
    while len(fibonacci) < 13:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    texts.append(fibonacci[-1])
    for _ in range(300):
        words = [f"w{random.randrange(9)}" for _ in range(random.randrange(30))]
        for _ in range(random.randrange(3)):
            period = [f"w{random.randrange(9)}" for _ in range(random.randrange(1, 40))]
            words += (period * 9)[: random.randrange(9 * len(period))] + [f"w{random.randrange(9)}" for _ in range(random.randrange(6))]
        texts.append(random.choice([" ", "  ", "\n"]).join(words))
    docs = spark.createDataFrame([(k % 50, text, "x") for k, text in enumerate(texts)], f"{SCHEMA}, runs string")
    got = {(r.doc_id, r.text, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in periodic_runs.collapse_runs(docs).collect()}
    expected = set()
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 30_000, 1)] if len(words) == 30_000 else runs_of(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected.add((k % 50, text, len(words), tuple(runs), None if text is None else kept))
    assert got == expected
