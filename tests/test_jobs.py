"""Job runners: what they write and report."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lumbung.plans import customers, models, products, students, text


def test_salary_model_is_saved_with_its_feature_order(spark, odd, scratch):
    path = os.path.join(scratch, "salary-model")
    summary = models.run_salary_regression(spark, odd, path).first()
    loaded = PipelineModel.load(path)
    assert loaded.stages[0].getInputCols() == ["experience", "age"]
    row = spark.createDataFrame([(10, 30)], "experience bigint, age bigint")
    got = loaded.transform(row).first().prediction
    assert got == pytest.approx(summary.intercept + 10 * summary.coef_experience + 30 * summary.coef_age)


def test_shopper_model_is_saved(spark, odd, scratch):
    path = os.path.join(scratch, "shopper-model")
    centres = models.run_shopper_clustering(spark, odd, path).collect()
    assert len(PipelineModel.load(path).stages[-1].clusterCenters()) == len(centres) == 3


def test_document_ingest_sets_aside_bad_bodies_and_clusters(spark, odd, scratch):
    out = os.path.join(scratch, "students")
    rejected = students.run_student_docs_ingest(spark, odd, out)
    bodies = pq.read_table(os.path.join(odd, "mahasiswa_docs.parquet")).column("body").to_pylist()

    def is_object(b):
        try:
            return isinstance(json.loads(b), dict)
        except (TypeError, ValueError):
            return False

    assert rejected == sum(1 for b in bodies if not is_object(b))
    stored = spark.read.parquet(os.path.join(out, "collection"))
    assert stored.count() == len(bodies) - rejected
    # Within each file the rows are sorted by nim.
    per_file = stored.select(F.input_file_name().alias("f"), "nim").collect()
    by_file = {}
    for r in per_file:
        by_file.setdefault(r.f, []).append(r.nim)
    for nims in by_file.values():
        present = [n for n in nims if n is not None]
        assert present == sorted(present)


def test_feature_and_product_jobs_write_their_tables(spark, odd, scratch):
    customers.run_customer_features(spark, odd, os.path.join(scratch, "features"))
    products.run_prepare_products(spark, odd, os.path.join(scratch, "products"))
    assert spark.read.parquet(os.path.join(scratch, "features")).count() == customers.clean_customers(spark, odd).count()
    assert spark.read.parquet(os.path.join(scratch, "products")).count() == products.prepare_products(spark, odd).count()


def test_word_count_job_reads_text_files(spark, scratch):
    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    # Made-up log lines.
    with open(os.path.join(folder, "a.log"), "w", encoding="utf-8") as fh:
        fh.write("Error error\tWARN\n\nwarn  done\n")
    out = os.path.join(scratch, "counts")
    text.run_word_count(spark, folder, out)
    got = dict(line.split("\t") for line in (r.value for r in spark.read.text(out).collect()))
    assert got == {"error": "2", "warn": "2", "done": "1"}
