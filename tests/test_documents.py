"""Student documents and keyed writes, checked against plain Python."""

from __future__ import annotations

import json
import os
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lumbung.operators.keyed import latest_by_key, upsert_by_key
from lumbung.plans import students
from lumbung.sources import documents
from lumbung.sources.documents import append_documents, read_collection, write_clustered


def bodies(folder: str) -> list[str]:
    return pq.read_table(os.path.join(folder, "mahasiswa_docs.parquet")).column("body").to_pylist()


def parsed(folder: str) -> list[dict]:
    out = []
    for b in bodies(folder):
        try:
            doc = json.loads(b)
        except (TypeError, ValueError):
            continue
        if isinstance(doc, dict):
            out.append(doc)
    return out


def text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def test_ingest_matches_python(spark, odd):
    expected = Counter()
    for d in parsed(odd):
        bio = d.get("biodata") if isinstance(d.get("biodata"), dict) else None
        kontak = bio.get("kontak") if bio and isinstance(bio.get("kontak"), dict) else None
        expected[(text(d.get("_id")), text(d.get("nim")), d.get("nama"), d.get("jurusan"),
                  bio.get("alamat") if bio else None, kontak.get("email") if kontak else None)] += 1
    got = students.student_docs_ingest(spark, odd).select(
        "_id", "nim", "nama", "jurusan", "biodata.alamat", "biodata.kontak.email"
    ).collect()
    assert Counter(tuple(r) for r in got) == expected


def test_field_profile_matches_python(spark, odd):
    counts = Counter()

    def walk(prefix, obj):
        for k, v in obj.items():
            path = f"{prefix}.{k}" if prefix else k
            if v is not None:
                counts[path] += 1
                if isinstance(v, dict):
                    walk(path, v)

    for d in parsed(odd):
        walk("", d)
    got = {r.field: r.documents for r in students.student_docs_field_profile(spark, odd).collect()}
    assert got == dict(counts)


def test_lookup_by_nim(spark, odd):
    docs = students.student_docs_ingest(spark, odd)
    nim = docs.where(F.col("nim").isNotNull()).first().nim
    got = students.student_lookup_by_nim(spark, odd, nim).collect()
    assert len(got) == sum(1 for d in parsed(odd) if text(d.get("nim")) == nim)
    assert students.student_lookup_by_nim(spark, odd, "no-such-nim").count() == 0


def test_lookup_on_clustered_collection_pushes_the_filter(spark, odd, scratch):
    path = os.path.join(scratch, "collection")
    write_clustered(students.student_docs_ingest(spark, odd), path, "nim")
    plan = students.lookup_students(spark.read.parquet(path), "2000000001")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(nim), EqualTo(nim,2000000001)]" in plan


def test_append_then_read_equals_single_load(spark, scratch):
    # Made-up documents: the second batch carries fields the first lacks.
    first = spark.createDataFrame([('{"_id": "1", "nim": "10", "nama": "A"}',)], "body string")
    second = spark.createDataFrame([('{"_id": "2", "nim": 11, "nama": "B", "angkatan": 2020, "ipk": 3.5}',)], "body string")
    path = os.path.join(scratch, "coll")
    append_documents(students.parse_students(first, "_id STRING, nim STRING, nama STRING"), path)
    append_documents(students.parse_students(second), path)
    got = read_collection(spark, path).select("_id", "nim", "nama", "angkatan", "ipk").orderBy("_id").collect()
    assert [tuple(r) for r in got] == [("1", "10", "A", None, None), ("2", "11", "B", 2020, 3.5)]


def test_latest_write_wins_with_tie_breaks(spark):
    # Made-up writes: key 1 has a tie on time broken by name; key 2 ends with a null-name write.
    rows = [
        ("1", "Ana", "X", 5), ("1", "Budi", "X", 5), ("1", "Zed", "Y", 4),
        ("2", "Cici", "Z", 1), ("2", None, "Z", 2), ("2", None, "Z", 2),
    ]
    df = spark.createDataFrame(rows, "nim string, nama string, jurusan string, write_time int")
    got = {r.nim: (r.nama, r.jurusan, r.write_time) for r in latest_by_key(df, ["nim"], ["write_time", "nama", "jurusan"]).collect()}
    assert got == {"1": ("Budi", "X", 5), "2": (None, "Z", 2)}
    again = upsert_by_key(latest_by_key(df, ["nim"], ["write_time", "nama", "jurusan"]), df, ["nim"],
                          ["write_time", "nama", "jurusan"])
    assert {r.nim: (r.nama, r.jurusan, r.write_time) for r in again.collect()} == got


def test_apply_writes_twice_is_unchanged(spark, odd, scratch):
    writes = spark.read.parquet(os.path.join(odd, "mahasiswa_writes.parquet"))
    once = students.apply_student_writes(spark, writes, os.path.join(scratch, "v1"))
    twice = students.apply_student_writes(spark, writes, os.path.join(scratch, "v2"), os.path.join(scratch, "v1"))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_profile_reaches_any_depth_and_mixed_types(spark):
    # Made-up documents: one nested 20 levels deep, and a field that is an object here and text there.
    deep = {"x": 1}
    for level in range(20):
        deep = {f"k{level}": deep}
    bodies = [json.dumps(deep), '{"a": {"b": {"c": 1}}}', '{"a": "text"}']
    found = {r.field: r.documents for r in documents.field_profile(spark.createDataFrame([(b,) for b in bodies], "body string")).collect()}
    assert {"a": 2, "a.b": 1, "a.b.c": 1}.items() <= found.items() and len(found) == 24


def test_only_well_formed_objects_are_documents(spark):
    # Made-up bodies, most of them deliberately broken.
    bodies = ['{"a": 1}', '{"a": 1} junk', '{"a": 1}}', "{'a': 1}", "[1]", "1", "", None, "{}", '{"a": 1}, {"a": 2}']
    bodies += ['{"a": 1}]', '{"a": 1}] junk', '{"a": NaN}', '{"a": 1}, "b": {"c": 2}', '{"a": 1}]}']
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r.body for r in rows.where(documents.is_json_object(F.col("body"))).collect()] == ['{"a": 1}', "{}"]
