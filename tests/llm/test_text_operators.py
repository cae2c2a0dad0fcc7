"""Operators on single tables of documents, against plain Python over small rows."""

from __future__ import annotations

import hashlib
import math
import os
import time
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from lumbung.llm import byte_bpe, components, exact_dedup, language_model, line_dedup, mixing, quality, set_join, sharding

SCHEMA = "doc_id long, text string, source string"

# Made-up rows: nulls, empty and very long texts, ties and repeated texts.
ODD = [
    (1, None, "a"),
    (2, "", None),
    (3, "One two THREE four five.\nSix  seven\t eight", "a"),
    (4, "one two three four five.\nsix  seven\t eight", "b"),
    (5, "É é <|endoftext|> 12345   x" * 3, None),
    (6, "word " * 60_000, "b"),
    (7, "x" * 300_000, "a"),
    (8, " \n\n ", "a"),
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def low(text):
    return (text or "").encode().lower()


@pytest.mark.parametrize("shards", [1, 3, 24])
def test_shards_are_even_and_slots_gapless(documents, shards):
    placed = sharding.shard_rows(documents.select("doc_id"), ["doc_id"], shards).collect()
    slots = defaultdict(list)
    for row in placed:
        slots[row.shard].append(row.slot)
    sizes = [len(s) for s in slots.values()]
    assert len(placed) == documents.count() and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_one_more_shard_moves_few_rows(documents):
    rows = documents.select("doc_id")
    before = {r.doc_id: r.shard for r in sharding.shard_rows(rows, ["doc_id"], 10, slack=0.5).collect()}
    after = {r.doc_id: r.shard for r in sharding.shard_rows(rows, ["doc_id"], 11, slack=0.5).collect()}
    assert sum(before[k] != after[k] for k in before) < 0.35 * len(before)


def test_tokens_equal_tiktoken_and_decode(odd_docs, vocabulary):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    known = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = byte_bpe.decode_tokens(byte_bpe.encode_texts(odd_docs, vocabulary), vocabulary)
    for row in coded.where("doc_id != 7").collect():
        ids = known.encode_ordinary(row.text or "")
        assert bytes(row.tokens) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert bytes(row.decoded) == (row.text or "").encode()


def test_targets_and_budgets():
    targets = mixing.source_targets({"a": 10, "b": 100, None: 100}, (3, 1, 2), 1.5, 2)
    assert targets["a"] == 20 and math.isclose(sum(targets.values()), 315)
    lengths, counts = [3, 5, 8, 700], [4, 1, 2, 3]
    for budget in range(0, 2133, 7):
        take = mixing.fit_lengths(lengths, counts, budget)
        total = sum(n * k for n, k in zip(lengths, take, strict=True))
        assert all(k <= most for k, most in zip(take, counts, strict=True)) and total <= budget


def test_mix_meets_its_targets_and_repeats(documents):
    rows = mixing.mix_sources(documents, (3, 1, 2), 1.5, seed=1).collect()
    taken, target = Counter(), {}
    for row in rows:
        assert 0 <= row.repeats <= 2
        taken[row.source] += row.size * row.repeats
        target[row.source] = row.target
    assert all(abs(taken[s] - target[s]) <= max(5, 0.01 * target[s]) for s in target)
    assert sorted(rows) == sorted(mixing.mix_sources(documents.repartition(7), (3, 1, 2), 1.5, seed=1).collect())


def test_copies_keep_the_largest_id(odd_docs, documents):
    for docs in (odd_docs, documents):
        groups = defaultdict(list)
        for row in docs.collect():
            groups[low(row.text)].append(row.doc_id)
        found = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs).collect()}
        for text, ids in groups.items():
            for i in ids:
                row = found[i]
                assert (row.keep_id, row.group_size, row.kept) == (max(ids), len(ids), i == max(ids))
                assert row.digest == hashlib.sha256(text).hexdigest()


def test_only_ascii_letters_are_lower_cased(spark):
    # Made-up texts; the last ones hold bytes that are no characters.
    texts = ["", "ABC xyz [@`{", "\u00c9T\u00c9 Z", "\u0130STANBUL", "\u03a3\u0391\u03a3", "\u212a K", "A\u0000Z", "\U0001f600 OK"]
    raw = [text.encode() for text in texts] + [b"A\xff\x80Z", b"\xc3", b"\xe2\x82 B", b"\xc0\xafQ"]
    table = spark.createDataFrame([(bytearray(text),) for text in raw], "raw binary").select(F.col("raw").cast("string").alias("text"))
    translated = F.translate("text", exact_dedup.UPPER, exact_dedup.LOWER)
    rows = table.select(F.hex(exact_dedup.normal_text(F.col("text"))), F.hex(translated)).collect()
    assert len(rows) == len(raw) and all(now == then for now, then in rows)
    assert "lower(" in str(exact_dedup.normal_text(F.col("text")))


def test_copies_with_null_and_repeated_ids(spark):
    # Made-up rows: ids that are missing or come twice, texts that are missing or empty.
    rows = [(1, "Same"), (1, "sAME"), (None, "same"), (2, None), (3, ""), (None, "alone"), (4, "\u00c9"), (5, "\u00e9")]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).drop("digest")
    expected = [(1, 1, 3, True)] * 2 + [(None, 1, 3, False), (2, 3, 2, False), (3, 3, 2, True), (None, None, 1, False), (4, 4, 1, True), (5, 5, 1, True)]
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_repeated_passage_is_cut_once(spark):
    # Made-up lines; the passage stands between different lines in each document.
    passage = "\n".join(f"passage line {k} " + " ".join(f"p{k}w{j}" for j in range(45)) for k in range(4))
    own = lambda i, part: "\n".join(f"document {i} {part} line {k} of its own" for k in range(5))
    rows = [(i, f"{own(i, 'first')}\n{passage}\n{own(i, 'last')}", "s") for i in range(6)]
    cleaned = {r.doc_id: r for r in line_dedup.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert cleaned[0].text == rows[0][1]
    for i in range(1, 6):
        assert cleaned[i].text == f"{own(i, 'first')}\n{own(i, 'last')}"


@pytest.mark.parametrize(("lines", "words"), [(6, 10), (3, 20), (13, 2), (2, 13), (1, 45)])
def test_repeated_passage_of_short_lines_is_cut_whole(spark, lines, words):
    # Made-up lines; every document has its own ones around the passage, the last two are copies.
    passage = "\n".join(" ".join(f"p{k}w{j}" for j in range(words)) for k in range(lines))
    own = lambda i, part: "\n".join(f"document {i} {part} line {k} of its own" for k in range(i % 3 + 1))
    rows = [(i, f"{own(i, 'first')}\n{passage}\n\n{own(i, 'last')}", "s") for i in range(20)]
    rows += [(i, f"\n{own(30, 'long')}\n{passage}\nshort end\n \n", "s") for i in (30, 31)]
    cleaned = {r.doc_id: r for r in line_dedup.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert cleaned[0].text == rows[0][1] and cleaned[0].removed_chunks == 0
    for i in range(1, 20):
        assert (cleaned[i].text, cleaned[i].removed_chunks) == (f"{own(i, 'first')}\n{own(i, 'last')}", lines)
    assert cleaned[30].text == f"\n{own(30, 'long')}\nshort end\n \n" and cleaned[31].text == ""


def test_cut_lines_equal_brute_force(spark):
    # Made-up texts from few lines, so that passages repeat, overlap and follow each other.
    random = Random(3)
    lines = [" ".join(f"l{k}w{j}" for j in range(random.choice([1, 4, 9, 14, 30, 41]))) for k in range(12)]
    texts = {i: [random.choice(lines) for _ in range(random.randrange(1, 9))] for i in range(60)}
    first, expected = {}, {}
    for i, text in texts.items():
        cut = set()
        for a in range(len(text)):
            for b in range(a + 1, len(text) + 1):
                count = len(" ".join(text[a:b]).split())
                if count >= (25 if b - a > 1 else 40):
                    doc, at = first.setdefault(tuple(text[a:b]), (i, a))
                    if doc != i or a >= at + b - a:
                        cut.update(range(a, b))
        expected[i] = "\n".join(line for k, line in enumerate(text) if k not in cut)
    docs = spark.createDataFrame([(i, "\n".join(text), "s") for i, text in texts.items()], SCHEMA)
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(docs).collect()} == expected


def test_lines_with_equal_hashes_are_compared(spark, monkeypatch):
    # Made-up lines of 50 words; the hash is made to tell them apart by their first word alone.
    monkeypatch.setattr(line_dedup, "line_hash", lambda line: F.xxhash64(F.substring_index(line, " ", 1)))
    line = lambda first, rest: f"{first} " + " ".join(f"{rest}{j}" for j in range(49))
    rows = [(i, f"{line('same', f'd{i}w')}\n{line('copied', 'c')}", "s") for i in range(5)]
    cleaned = {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert cleaned == {i: text if i == 0 else text.split("\n")[0] for i, text, _ in rows}


def test_inserted_lines_move_only_the_chunks_next_to_them(spark):
    # Made-up lines; the second text has one more line in the middle.
    lines = [f"line {k} of a text" for k in range(200)]
    rows = [(1, "\n".join(lines), "s"), (2, "\n".join([*lines[:100], "one more", *lines[100:]]), "s")]
    marks = F.transform(F.split("text", "\n"), line_dedup.line_hash)
    measured = F.struct(F.transform(marks, lambda _: F.lit(5)).alias("words"), marks.alias("marks"))
    found = spark.createDataFrame(rows, SCHEMA).select("doc_id", F.inline(line_dedup.content_chunks(measured))).collect()
    one, two = ({tuple(r._key) for r in found if r.doc_id == i} for i in (1, 2))
    assert len(one) > 30 and len(one - two) <= 2 and sum(map(len, two)) == 201


def test_rows_that_share_an_id_are_cut_apart(spark):
    # Made-up lines; id 1 is given to two texts, id 2 to two equal ones.
    copied = " ".join(f"c{j}" for j in range(50))
    rows = [(1, f"first\n{copied}", "s"), (1, f"second\n{copied}", "s"), (2, f"third\n{copied}", "s"), (2, f"third\n{copied}", "s")]
    cleaned = sorted((r.doc_id, r.text) for r in line_dedup.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect())
    assert sorted(text.count("c49") for i, text in cleaned if i == 1) == [0, 1]
    assert cleaned[2:] == [(2, "third"), (2, "third")]


def test_chunks_join_to_the_text(odd_docs):
    chunks = line_dedup.line_chunks(F.col("text"))
    joined = odd_docs.select("text", F.array_join(F.transform(chunks, lambda c: c["text"]), "\n").alias("again"))
    assert all(row.text == row.again for row in joined.collect())


def test_quality_agrees_with_held_back_labels(spark, documents):
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "labels.parquet"))
    judged = quality.score_quality(documents.select("doc_id", "text")).withColumnRenamed("quality", "score")
    rows = judged.join(labels, "doc_id").collect()
    good, bad = [r for r in rows if r.quality == 1], [r for r in rows if r.quality == 0]
    assert sum(r.good for r in good) >= 0.98 * len(good)
    assert sum(not r.good for r in bad) >= 0.9 * len(bad)


def test_language_model_counts_and_gains(documents):
    part = language_model.held_out(F.col("doc_id"))
    model = language_model.train(documents.where(~part))
    counts = Counter()
    for row in documents.where(~part).collect():
        counts.update([*low(row.text).split(), None])
    total, space = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    texts = {r.doc_id: r.text for r in documents.collect()}
    scored = language_model.score(documents, model).withColumn("held_out", part).collect()
    assert model.train_tokens == total and len(scored) == len(texts)
    for row in scored:
        tokens = [*low(texts[row.doc_id]).split(), None]
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(counts[t] > 0 for t in tokens))
        assert math.isclose(row.base_score, sum(math.log10((counts[t] + 1) / space) for t in tokens), rel_tol=1e-9)
    assert sum(r.score for r in scored if r.held_out) > sum(r.base_score for r in scored if r.held_out)


def test_language_model_counts_by_row(spark, monkeypatch):
    # Made-up texts under null and repeated ids; only one count is sent to the executors, the others are joined.
    monkeypatch.setattr(language_model, "NEAR_COUNTS", 1)
    docs = spark.createDataFrame([(None, "a b", "s"), (None, "a c", "s"), (7, "b b c", "s"), (7, "a", "s"), (7, "a", "s")], SCHEMA)
    scored = language_model.score(docs, language_model.train(docs)).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known) for r in scored) == [("7", 2, 2), ("7", 2, 2), ("7", 4, 4), ("None", 3, 3), ("None", 3, 3)]


def test_gradients_of_scattered_contexts_add_up_fast():
    # Random values in place of gradients: most groups have one or two rows, one has a thousand.
    random = np.random.default_rng(5)
    groups = np.concatenate([np.zeros(1000, np.int64), random.integers(1, 6000, 7192)])
    values = random.normal(size=(len(groups), language_model.CLASSES)).astype(np.float32)
    order = np.argsort(groups, kind="stable")
    starts = np.flatnonzero(np.diff(groups[order], prepend=-1))
    expected = np.zeros((6000, values.shape[1]))
    np.add.at(expected, groups, values)
    sums = language_model.group_sums(values, order, starts)
    assert np.allclose(sums, expected[groups[order[starts]]], atol=1e-3)
    assert np.array_equal(sums, np.add.reduceat(values.take(order, axis=0), starts, axis=0))

    def least_time(add):
        times = []
        for _ in range(15):
            begun = time.process_time()
            add()
            times.append(time.process_time() - begun)
        return min(times)

    plain = least_time(lambda: np.add.reduceat(values.take(order, axis=0), starts, axis=0))
    assert least_time(lambda: language_model.group_sums(values, order, starts)) < 0.75 * plain


def test_chances_of_a_context_add_up_to_one(spark):
    # Made-up texts; every known word and one unseen word per shared class follow the same context.
    words = [f"w{k}" for k in range(60)]
    texts = spark.createDataFrame([(k, " ".join(words[k % 7 :: k % 5 + 1]), "s") for k in range(50)], SCHEMA)
    model = language_model.train(texts)
    new_word = lambda k: f"new{chr(97 + k % 26)}{chr(97 + k // 26)}"
    unseen = {}
    for k in range(676):
        ending = int(language_model.tokens_of(pa.array([new_word(k)]))[1][0])
        unseen.setdefault(ending, new_word(k))
    assert len(unseen) == language_model.SHARED_CLASSES
    asked = [(0, "w1", "s"), *((k, f"w1 {word}", "s") for k, word in enumerate([*words, *unseen.values()], 1))]
    chances = {r.doc_id: r for r in language_model.score(spark.createDataFrame(asked, SCHEMA), model, text_column="text").collect()}
    # The end follows every text, so its own chance after each word is taken off by way of the model's weights.
    weights, bias, own, mass, known, times = model.shared.value
    total = 0.0
    for k, text, _ in asked:
        tokens, endings, offsets = language_model.tokens_of(pa.array([text]))
        classes = language_model._class_of(tokens, endings, own)
        rows = language_model.contexts_of(tokens, offsets, len(weights))
        logs = language_model.log_chances(weights, bias, rows)[np.arange(len(tokens)), classes] / math.log(10) - mass[classes]
        counts = dict(zip(known.tolist(), times.tolist(), strict=True))
        logs += [math.log10(counts.get(int(token), 0) + 1) for token in tokens]
        assert math.isclose(logs.sum(), chances[k].score, rel_tol=1e-5)
        total += 10 ** logs[1]
    assert math.isclose(total, 1, rel_tol=1e-4)


def shingles(text, width):
    words = low(text).split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize(("percent", "links"), [(60, 1_000_000), (60, 3), (85, 1_000_000)])
def test_similar_documents_equal_brute_force(spark, monkeypatch, percent, links):
    monkeypatch.setattr(components, "TASK_LINKS", links)
    # Made-up texts: chains of small changes, so that groups hold pairs that are not alike themselves.
    words = [f"w{k}" for k in range(60)]
    rows = [(i, " ".join(words[i % 7 * 2 :] + [f"z{i // 7}"] * (i // 7)), "s") for i in range(42)]
    rows += [(100, None, "s"), (101, "", "s"), (102, "two words", "s"), (103, "Two  words", "s")]
    sets = {i: shingles(text, 4) for i, text, _ in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    docs = spark.createDataFrame(rows, SCHEMA)
    found = set_join.similar_documents(docs, percent, 4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    named = docs.withColumn("doc_id", F.format_string("%04d", "doc_id"))
    found = set_join.similar_documents(named, percent, 4).collect()
    assert {int(r.doc_id): int(r.component_id) for r in found} == {i: group[i] for i in sets}


def test_empty_tables(no_docs, vocabulary):
    assert sharding.shard_rows(no_docs, ["doc_id"], 4).count() == 0
    assert byte_bpe.encode_texts(no_docs, vocabulary).count() == 0
    assert mixing.mix_sources(no_docs, (1,), 1.5).count() == 0
    assert exact_dedup.exact_duplicates(no_docs).count() == 0
    assert line_dedup.drop_repeated_passages(no_docs).count() == 0
    assert quality.score_quality(no_docs).count() == 0
    assert set_join.similar_documents(no_docs).count() == 0
    assert language_model.score(no_docs, language_model.train(no_docs)).count() == 0


def test_odd_rows_everywhere(odd_docs):
    assert quality.score_quality(odd_docs).count() == len(ODD)
    assert mixing.mix_sources(odd_docs, (1, 2), 1.5).count() == len(ODD)
    assert set_join.similar_documents(odd_docs).count() == len(ODD)
    assert language_model.score(odd_docs, language_model.train(odd_docs)).count() == len(ODD)
    cleaned = line_dedup.drop_repeated_passages(odd_docs.withColumn("removed_chunks", F.lit("x")))
    assert {r.doc_id: r.text for r in cleaned.collect()} == {i: text for i, text, _ in ODD}
