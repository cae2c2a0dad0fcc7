"""Landed files: CSV landing and reading, manifests and delimited round trips."""

from __future__ import annotations

import csv
import io
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from lumbung.sources.files import read_delimited, write_delimited


def python_csv_rows(path: str, content: bytes) -> list[tuple]:
    text = content.decode("utf-8")
    if text.startswith("﻿"):
        text = text[1:]
    reader = csv.reader(io.StringIO(text, newline=""))
    next(reader, None)
    out = []
    for rec in reader:
        raw_id = rec[0] if rec else ""
        try:
            ident = int(raw_id)
        except ValueError:
            ident = None
        out.append((path, ident, rec[1] if len(rec) > 1 and rec[1] != "" else None))
    return out


def landed(folder: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, "landed_files.parquet")).to_pylist()


def test_delimited_round_trip_keeps_spaces_and_nulls(spark, scratch):
    # Made-up names with trailing and leading spaces and a null.
    rows = [(1, "Ana "), (2, None), (3, "  Budi"), (4, "a,b")]
    df = spark.createDataFrame(rows, "id bigint, name string")
    path = os.path.join(scratch, "out")
    write_delimited(df, path)
    back = read_delimited(spark, path, "id BIGINT, name STRING").collect()
    assert sorted((r.id, r.name) for r in back) == rows
    assert df.where(F.col("id") > 0).count() == 4


def test_delimited_files_give_back_every_value(spark, scratch):
    # Made-up names with the characters that delimited files use themselves.
    names = ["", None, 'a"b', "back\\slash\\", "line\nbreak", " spaces ", "a,b", '\\"x', '"', "null"]
    rows = spark.createDataFrame(list(enumerate(names)), "id long, name string")
    write_delimited(rows, f"{scratch}/names")
    again = read_delimited(spark, f"{scratch}/names", "id long, name string")
    assert sorted(map(tuple, again.collect())) == list(enumerate(names))
