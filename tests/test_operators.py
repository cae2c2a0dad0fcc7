"""Generic operators and readers on small made-up inputs."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from lumbung.operators import aggregate, columns, stats
from lumbung.operators.cleaning import impute_mean
from lumbung.sources.documents import read_documents
from lumbung.sources.tables import scan_table, scan_text


def test_group_aggregates_keep_null_groups(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", None, 20), (None, 3, None)], "k string, x int, y int")
    got = {r.k: (r.n, r.m) for r in aggregate.group_count_avg(df, ["k"], "x", "y", "n", "m").collect()}
    assert got == {"a": (1, 15.0), None: (1, None)}
    ext = {r.k: (r.hi, r.lo) for r in aggregate.group_extremes(df, ["k"], "y", "x", "hi", "lo").collect()}
    assert ext == {"a": (20, 1), None: (None, 3)}
    assert [r.k for r in aggregate.group_mean(df, "k", "y", "m").collect()] == [None, "a"]


def test_column_helpers(spark):
    df = spark.createDataFrame([(2_000_000_000, 3, "2024-03-03", {"p": 1, "q": "x"})],
                               "a int, b int, d string, s struct<p:int,q:string>")
    row = df.select(columns.multiply_columns(F.col("a"), F.col("b")).alias("m")).first()
    assert row.m == 6_000_000_000
    parts = columns.date_parts(F.to_date("d"))
    assert df.select(*[v.alias(k) for k, v in parts.items()]).first() == (2024, 3, 1)
    assert columns.flatten_struct(df, "s").columns == ["a", "b", "d", "p", "q"]
    encoded = df.select(columns.encode_json(["a", "d"]).alias("j")).first().j
    assert json.loads(bytes(encoded).decode("utf-8")) == {"a": 2_000_000_000, "d": "2024-03-03"}


def test_scan_table_casts_per_field(spark, scratch):
    path = os.path.join(scratch, "t")
    # Made-up rows: one text value that is not an integer.
    spark.createDataFrame([("1", "a"), ("x", "b")], "id string, name string").write.parquet(path)
    got = scan_table(spark, path, "name STRING, id BIGINT").orderBy("name").collect()
    assert [tuple(r) for r in got] == [("a", 1), ("b", None)]


def test_scan_text_and_documents(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(os.path.join(folder, "sub"))
    with open(os.path.join(folder, "sub", "a.txt"), "w") as fh:
        fh.write("one\ntwo\n")
    assert sorted(r.value for r in scan_text(spark, folder).collect()) == ["one", "two"]
    docs = os.path.join(scratch, "docs.json")
    with open(docs, "w") as fh:
        fh.write('{"nim": "1", "biodata": {"alamat": "X"}}\n{"nim": "2", "ipk": 3.5}\n')
    got = read_documents(spark, docs).orderBy("nim").collect()
    assert got[0].biodata.alamat == "X" and got[1].biodata is None and got[1].ipk == 3.5


def test_summary_percentiles(spark):
    df = spark.createDataFrame([(float(i), float(-i)) for i in range(1, 101)], "a double, b double")
    row = stats.summary_percentiles(spark, df, ["a", "b"], [50]).first()
    assert row.summary == "50%" and row.a == 50.0 and row.b == pytest.approx(-51.0, abs=1.0)


def test_assemble_features_keeps_order(spark):
    from lumbung.operators.models import assemble_features

    df = spark.createDataFrame([(1, 2.5)], "a int, b double")
    assert list(assemble_features(df, ["b", "a"], "f").first().f) == [2.5, 1.0]


def test_explode_tokens(spark):
    from lumbung.functions.text import explode_tokens, space_tokens

    df = spark.createDataFrame([("a  b",)], "t string")
    assert [r.word for r in explode_tokens(df, space_tokens(F.col("t"))).collect()] == ["a", "", "b"]


def test_mean_fills_nulls_and_leaves_nan(spark):
    rows = spark.createDataFrame([(1, 2.0), (2, None), (3, float("nan")), (4, 4.0)], "id int, rating float")
    filled = {r.id: r.rating for r in impute_mean(rows, ["rating"]).collect()}
    assert filled[2] == 3.0 and filled[3] != filled[3]
