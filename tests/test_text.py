"""Tokenizers, word counts and hashed term features, checked against plain Python."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lumbung.functions.text import ml_tokens, space_tokens, whitespace_words
from lumbung.plans import text
from lumbung.plans.customers import review_tokens


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit, signed result."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data)
    for i in range(0, n - n % 4, 4):
        k = int.from_bytes(data[i : i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n - n % 4 :]
    k = 0
    for j, b in enumerate(tail):
        k |= b << (8 * j)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def java_split_tokens(s: str) -> list[str]:
    """Lower-case, split at single ASCII white space, drop trailing empties (Java split)."""
    if s == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\f\r]", s.lower())
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def lines(folder: str) -> list[dict]:
    return pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], folder, "text_lines.parquet")).to_pylist()


# Made-up lines covering tabs, double spaces, no-break spaces, blanks and case.
ODD_TEXT = ["Hello  World", "\tTab\tsep ", "", "   ", "Data data DATA", "a b c", "x  "]


def test_tokenizers_on_made_up_lines(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXT], "t string")
    got = df.select(
        whitespace_words(F.col("t")).alias("w"), space_tokens(F.col("t")).alias("s"), ml_tokens(F.col("t")).alias("m")
    ).collect()
    for t, row in zip(ODD_TEXT, got):
        assert row.w == [w for w in re.split(r"[\s ]+", t) if w]
        assert row.s == t.split(" ")
        assert row.m == java_split_tokens(t)


def test_ml_tokens_null_and_empty(spark):
    df = spark.createDataFrame([(None,), ("",), ("  ",)], "t string")
    assert [r.m for r in df.select(ml_tokens(F.col("t")).alias("m")).collect()] == [None, [""], []]


def test_word_count_laws(spark, sf001):
    counts = text.word_count_mapreduce(spark, sf001)
    total = counts.agg(F.sum("count")).first()[0]
    java_white_space = "[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
    words = sum(len([w for w in re.split(java_white_space, r["value"]) if w]) for r in lines("sf0.01"))
    assert total == words
    assert counts.where(F.col("word") != F.lower("word")).count() == 0


def test_rdd_count_law(spark, sf001):
    total = text.word_count_rdd(spark, sf001).agg(F.sum("count")).first()[0]
    rows = lines("sf0.01")
    assert total == len(rows) + sum(r["value"].count(" ") for r in rows)


def test_top10_matches_python(spark, sf001):
    c = Counter(w for r in lines("sf0.01") for w in r["value"].split(" ") if w)
    expected = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    got = [(r.word, r["count"]) for r in text.word_count_top10(spark, sf001).orderBy("rank").collect()]
    assert got == expected


def _python_tf(folder: str) -> dict[tuple, dict[int, float]]:
    out = {}
    for r in lines(folder):
        buckets = Counter(murmur3_32(t.encode("utf-8")) % 20 for t in java_split_tokens(r["value"]))
        out[(r["file_name"], r["line_no"])] = {b: float(n) for b, n in buckets.items()}
    return out


def test_hashed_tf_matches_murmur3(spark, odd):
    expected = _python_tf("odd")
    got = {}
    for r in text.text_hashed_tf(spark, odd).collect():
        got.setdefault((r.file_name, r.line_no), {})[r.bucket] = r.tf
    assert got == {k: v for k, v in expected.items() if v}


def test_tfidf_matches_formula(spark, odd):
    tf = _python_tf("odd")
    n = len(tf)
    df = Counter(b for buckets in tf.values() for b in buckets)
    got = text.text_tfidf(spark, odd).collect()
    assert len(got) == sum(len(v) for v in tf.values())
    for r in got:
        want = tf[(r.file_name, r.line_no)][r.bucket] * math.log((n + 1) / (df[r.bucket] + 1))
        assert math.isclose(r.tfidf, want, rel_tol=1e-9, abs_tol=1e-12)


def test_review_tokens_match_java_split(spark, odd):
    rows = pq.read_table(os.path.join(odd, "pelanggan.parquet")).to_pylist()
    got = review_tokens(spark, odd).collect()
    assert len(got) == len(rows)
    expected = Counter((r["id_pelanggan"], None if r["ulasan"] is None else tuple(java_split_tokens(r["ulasan"])))
                       for r in rows)
    assert Counter((r.id_pelanggan, None if r.tokens is None else tuple(r.tokens)) for r in got) == expected


def test_reduce_counts_bad_lines(spark):
    from lumbung.plans.text import reduce_counts

    # Made-up mapper output: one bad count discards its word; a line without a tab is bad for itself.
    data = ["a\t1", "a\t 2 ", "b\tx", "b\t3", "c\t+4", "c\t-1", "d", "d\t5", "e\t1.5", "f\t"]
    got = {r.word: r["count"] for r in reduce_counts(spark.createDataFrame([(x,) for x in data], "line string")).collect()}
    assert got == {"a": 3, "c": 3}


def test_word_index_of_odd_lines(spark):
    # Made-up lines: words that repeat within a line, a line that comes twice, missing texts, numbers and files.
    rows = [("a", 2, "x Y x"), ("a", 1, "y\tx"), ("a", 2, "x Y x"), ("a", None, "x z"), ("b", 7, " \u00a0 "), ("b", 8, None), (None, 3, "X"), ("c", 5, "Z")]
    places, found = {}, Counter()
    for name, number, value in rows:
        for word in (value or "").lower().split():
            found[word, name] += 1
            places.setdefault((word, name), set()).update({number} - {None})
    files = Counter(word for word, _ in places)
    index = text.word_index(spark.createDataFrame(rows, "file_name string, line_no int, value string"))
    got = {(r.word, r.file_name): (r.occurrences, r.lines, r.files) for r in index.collect()}
    assert index.count() == len(got)
    assert got == {key: (found[key], sorted(lines), files[key[0]]) for key, lines in places.items()}


def test_words_are_shuffled_once_for_the_index(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(text, "materialize", lambda df: kept.append(df) or df)
    text.word_index(spark.createDataFrame([("a", 1, "x y x")], "file_name string, line_no int, value string"))
    assert kept[0]._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(word") == 1
