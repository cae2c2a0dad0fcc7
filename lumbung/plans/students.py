"""Student documents and keyed student writes.

Documents come from a document store export, one JSON object per row; their
fields vary (an optional profile with a nested contact, an optional year or
grade point).  Keyed writes carry the time each write was applied; the
latest write of a student number wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumbung.operators.columns import flatten_struct
from lumbung.operators.keyed import latest_by_key, read_keyed, write_keyed
from lumbung.sources import documents
from lumbung.sources.tables import read_table

# The merged document schema: student number, name, major, profile (address,
# contact with email and phone), intake year and grade point.
STUDENT_SCHEMA = (
    "_id STRING, nim STRING, nama STRING, jurusan STRING, "
    "biodata STRUCT<alamat: STRING, kontak: STRUCT<email: STRING, telepon: STRING>>, "
    "angkatan BIGINT, ipk DOUBLE"
)
STUDENT_COLUMNS = ["_id", "nim", "nama", "jurusan", "biodata", "angkatan", "ipk"]
WRITE_ORDER = ["write_time", "nama", "jurusan"]


def parse_students(raw: DataFrame, schema: str = STUDENT_SCHEMA) -> DataFrame:
    return documents.parse_documents(raw, schema)


def student_docs_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student document with the merged nested schema."""
    return parse_students(read_table(spark, data_dir, "mahasiswa_docs"))


def lookup_students(docs: DataFrame, nim: str) -> DataFrame:
    return documents.lookup_by_key(docs, nim=nim)


def student_lookup_by_nim(spark: SparkSession, data_dir: str, nim: str | None = None) -> DataFrame:
    """Documents whose nim equals ``nim`` exactly.

    Without a value, the smallest nim present is looked up (a value that is
    guaranteed to exist, found by Spark as a scalar subquery).
    """
    docs = student_docs_ingest(spark, data_dir)
    value = F.lit(nim) if nim is not None else docs.agg(F.min("nim")).scalar()
    return docs.where(F.col("nim") == value)


def flatten_contacts(docs: DataFrame) -> DataFrame:
    """Lift address and contact fields to top-level columns (absent levels give null)."""
    profile = flatten_struct(docs.select("_id", "nim", "nama", "biodata"), "biodata")
    return flatten_struct(profile, "kontak").select("_id", "nim", "nama", "alamat", "email", "telepon")


def student_contact_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_contacts(student_docs_ingest(spark, data_dir))


def student_docs_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.field_profile(read_table(spark, data_dir, "mahasiswa_docs"))


def student_keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The student table after applying every keyed write: latest write per nim."""
    writes = read_table(spark, data_dir, "mahasiswa_writes")
    return latest_by_key(writes, ["nim"], WRITE_ORDER)


def reconcile_students(docs: DataFrame, table: DataFrame) -> DataFrame:
    """Per student number: its documents, and whether they all agree with the keyed table.

    Documents are summarised per number before the join, so one that is
    repeated many times stays one row.
    """

    def summary(name: str) -> list:
        return [F.min(name).alias(f"{name}_low"), F.max(name).alias(f"{name}_high"), F.count(name).alias(f"{name}_set")]

    found = docs.where(F.col("nim").isNotNull()).groupBy("nim").agg(
        F.count("*").alias("documents"), *summary("nama"), *summary("jurusan")
    )
    both = found.join(table.withColumn("in_table", F.lit(True)), "nim", "full")
    matched = F.col("in_table").isNotNull() & F.col("documents").isNotNull()

    def equal(name: str):
        uniform = F.col(f"{name}_set").isin(0, F.col("documents"))
        same = F.col(name).eqNullSafe(F.col(f"{name}_low")) & F.col(name).eqNullSafe(F.col(f"{name}_high"))
        return F.when(matched, uniform & same)

    compared = both.select(
        "nim",
        F.coalesce("documents", F.lit(0)).alias("documents"),
        equal("nama").alias("nama_equal"),
        equal("jurusan").alias("jurusan_equal"),
        "in_table",
    )
    status = (
        F.when(F.col("in_table").isNull(), "only_documents")
        .when(F.col("documents") == 0, "only_table")
        .when(F.col("nama_equal") & F.col("jurusan_equal"), "equal")
        .otherwise("different")
    )
    return compared.withColumn("status", status).drop("in_table")


def student_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_students(student_docs_ingest(spark, data_dir), student_keyed_upsert(spark, data_dir))


def run_student_docs_ingest(spark: SparkSession, data_dir: str, output_dir: str) -> int:
    """Job: store the documents clustered by nim, set rejected bodies aside, return their count."""
    raw = read_table(spark, data_dir, "mahasiswa_docs")
    out = output_dir.rstrip("/")
    documents.rejected_bodies(raw).write.mode("errorifexists").parquet(f"{out}/rejected")
    documents.write_clustered(parse_students(raw), f"{out}/collection", "nim")
    return spark.read.parquet(f"{out}/rejected").count()


def apply_student_writes(spark: SparkSession, writes: DataFrame, target: str, current: str | None = None) -> DataFrame:
    """Job: merge ``writes`` into the keyed table stored at ``current`` and store it at ``target``.

    Without ``current`` the writes start a new table.  The result is keyed by
    nim, clustered by nim, and re-applying the same writes leaves it equal.
    """
    merged = writes if current is None else spark.read.parquet(current).unionByName(writes)
    documents.write_clustered(latest_by_key(merged, ["nim"], WRITE_ORDER), target, "nim")
    return spark.read.parquet(target)


def run_student_writes(spark: SparkSession, data_dir: str, output_dir: str, current: str | None = None) -> int:
    """Job: apply the table of writes to the student table at ``current``, if any; store the result, return its rows."""
    return apply_student_writes(spark, read_table(spark, data_dir, "mahasiswa_writes"), output_dir, current).count()


def run_student_updates(spark: SparkSession, data_dir: str, table_dir: str) -> int:
    """Job: apply the table of writes in place to the student table at ``table_dir``; return its rows."""
    write_keyed(read_table(spark, data_dir, "mahasiswa_writes"), table_dir, ["nim"], WRITE_ORDER)
    return read_keyed(spark, table_dir).count()


def record_history(writes: DataFrame) -> DataFrame:
    """Every version of each student record with the time from which and until which it held.

    A write that changes nothing continues the version before it.
    """
    latest = latest_by_key(writes, ["nim", "write_time"], ["nama", "jurusan"])
    by_time = Window.partitionBy("nim").orderBy("write_time")
    record = F.struct("nama", "jurusan")
    starts = latest.withColumn("_before", F.lag(record).over(by_time)).where(~F.col("_before").eqNullSafe(record))
    return starts.select(
        "nim", "nama", "jurusan", F.col("write_time").alias("valid_from"), F.lead("write_time").over(by_time).alias("valid_to")
    )


def records_at(history: DataFrame, time: str) -> DataFrame:
    """The student table as it stood at ``time``."""
    at = F.lit(time).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(
        "nim", "nama", "jurusan"
    )


def student_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_history(read_table(spark, data_dir, "mahasiswa_writes"))


def run_student_history(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Job: store the history of all student records."""
    student_record_history(spark, data_dir).write.parquet(output_dir)


# Reference SQL (DuckDB dialect): latest write per key with the stated tie-breaks.
LATEST_WRITE_PER_NIM_SQL = """
SELECT nim, nama, jurusan, write_time FROM (
  SELECT *, row_number() OVER (PARTITION BY nim ORDER BY write_time DESC, nama DESC NULLS LAST,
                                jurusan DESC NULLS LAST) AS r FROM mahasiswa_writes)
WHERE r = 1
"""

# Documents: JSON objects only; nim as text (numbers by their digits).
STUDENT_DOCUMENTS_CTE = """
WITH d AS (SELECT CAST(body AS JSON) AS j FROM mahasiswa_docs WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
s AS (SELECT
  CASE WHEN json_type(j, '$._id') <> 'NULL' THEN json_extract_string(j, '$._id') END AS _id,
  CASE WHEN json_type(j, '$.nim') <> 'NULL' THEN json_extract_string(j, '$.nim') END AS nim,
  CASE WHEN json_type(j, '$.nama') <> 'NULL' THEN json_extract_string(j, '$.nama') END AS nama,
  CASE WHEN json_type(j, '$.jurusan') <> 'NULL' THEN json_extract_string(j, '$.jurusan') END AS jurusan,
  CASE WHEN json_type(j, '$.biodata.alamat') <> 'NULL' THEN json_extract_string(j, '$.biodata.alamat') END AS alamat,
  CASE WHEN json_type(j, '$.biodata.kontak.email') <> 'NULL' THEN json_extract_string(j, '$.biodata.kontak.email') END
    AS email,
  CASE WHEN json_type(j, '$.biodata.kontak.telepon') <> 'NULL' THEN json_extract_string(j, '$.biodata.kontak.telepon')
  END AS telepon
FROM d)
"""

STUDENT_CONTACTS_SQL = STUDENT_DOCUMENTS_CTE + "SELECT _id, nim, nama, alamat, email, telepon FROM s"

STUDENTS_BY_STORE_SQL = STUDENT_DOCUMENTS_CTE + """
, k AS (""" + LATEST_WRITE_PER_NIM_SQL + """),
g AS (SELECT coalesce(s.nim, k.nim) AS nim, count(s.nim) AS documents,
             CASE WHEN count(s.nim) > 0 AND count(k.nim) > 0 THEN bool_and(s.nama IS NOT DISTINCT FROM k.nama) END AS nama_equal,
             CASE WHEN count(s.nim) > 0 AND count(k.nim) > 0 THEN bool_and(s.jurusan IS NOT DISTINCT FROM k.jurusan) END
               AS jurusan_equal, count(k.nim) AS stored
      FROM (SELECT * FROM s WHERE nim IS NOT NULL) s FULL JOIN k ON s.nim = k.nim GROUP BY 1)
SELECT nim, documents, nama_equal, jurusan_equal,
       CASE WHEN stored = 0 THEN 'only_documents' WHEN documents = 0 THEN 'only_table'
            WHEN nama_equal AND jurusan_equal THEN 'equal' ELSE 'different' END AS status
FROM g
"""

RECORD_VERSIONS_SQL = """
WITH w AS (SELECT * FROM mahasiswa_writes QUALIFY row_number() OVER
             (PARTITION BY nim, write_time ORDER BY nama DESC NULLS LAST, jurusan DESC NULLS LAST) = 1),
s AS (SELECT *, row_number() OVER t = 1 OR nama IS DISTINCT FROM lag(nama) OVER t
                OR jurusan IS DISTINCT FROM lag(jurusan) OVER t AS new FROM w WINDOW t AS (PARTITION BY nim ORDER BY write_time))
SELECT nim, nama, jurusan, write_time AS valid_from, lead(write_time) OVER (PARTITION BY nim ORDER BY write_time) AS valid_to
FROM s WHERE new
"""
