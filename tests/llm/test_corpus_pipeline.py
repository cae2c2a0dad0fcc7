"""Stages of the corpus pipeline over small tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from lumbung.llm import quality

SCHEMA = "doc_id long, text string, source string"


def test_copies_leave_no_fragments(spark):
    # Made-up texts of long and short lines; later copies differ in blank lines at the start at most.
    lines = [" ".join(f"l{k}w{j}" for j in range(3 + k * 7 % 50)) for k in range(30)]
    text = "\n".join(lines)
    rows = [(1, text, "s"), (2, text, "s"), (3, f" \n\n{text}\n \n", "s"), (4, "short and alone", "s"), (5, None, "s")]
    left = corpus_pipeline.cut_passages(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(tuple(row) for row in left) == [rows[0], rows[3], rows[4]]


def test_null_and_repeated_ids_stay_single_rows(spark):
    # Made-up texts of equal length without common words, so that the stages have nothing to remove or repeat.
    ids = [None, None, 7, 7, 8, 9]
    docs = spark.createDataFrame([(i, " ".join(f"d{k}w{j}" for j in range(30)), "s") for k, i in enumerate(ids)], SCHEMA)
    for stage in (corpus_pipeline.cut_passages, corpus_pipeline.keep_one_of_alike, corpus_pipeline.mix):
        assert sorted(map(str, stage(spark, docs, "").collect())) == sorted(map(str, docs.collect()))


def test_columns_of_the_stages_own_names_stay(spark, documents):
    # Made-up columns with the names of the stages' results.
    named = documents.limit(200).selectExpr("*", "'q' AS quality", "doc_id AS good", "'r' AS removed_chunks", "'t' AS runs")
    docs = named
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, "")
        assert [name for name in docs.columns if name != corpus_pipeline.ROW] == named.columns
    rows = docs.collect()
    assert len(rows) > 50 and all((r.quality, r.good, r.removed_chunks, r.runs) == ("q", r.doc_id, "r", "t") for r in rows)


def test_rows_without_ids_train_the_classifier(spark, documents, monkeypatch):
    monkeypatch.setattr(quality, "TRAINING_DOCUMENTS", 400)
    known = quality.score_quality(documents.select("doc_id", "text")).where("good").count()
    without = quality.score_quality(documents.selectExpr("cast(null AS long) AS doc_id", "text")).where("good").count()
    assert 0 < without == pytest.approx(known, rel=0.1)


def test_whole_pipeline_on_a_small_and_an_empty_table(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/some/documents.parquet")
    documents.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    rows = corpus_pipeline.run(spark, f"{tmp_path}/some").collect()
    assert len(rows) > 300 and all(row.text is None or row.tokens is not None for row in rows)
    assert len({row.text for row in rows}) > 300
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
