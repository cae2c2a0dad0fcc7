"""Exact de-duplication that no group of copies can overload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each group of equal texts is merged in this many salted parts first.
SALTS = 16

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normal_text(text: Column) -> Column:
    """The text with A-Z in lower case and everything else as it is; empty for null."""
    text = F.coalesce(text, F.lit(""))
    # In a text of ASCII characters alone, the much faster lower() changes the same letters.
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept``, ``digest`` of the text.

    Texts are equal when identical after lower-casing A-Z.  The row with the
    largest id stays.  Copies are merged in three steps, each grouping by the
    whole text beside its digest: within a task (partial aggregation), within
    a salted part of the group, and over the parts' winners.  A group that
    holds a third of all rows thus sends one row per task and salt.  Winners
    return to the members over digest and salt, which splits hot groups again.

    Null texts equal empty ones.  Rows with a null id are counted in their
    group but never stay while another row can.  An id given twice counts twice.
    """
    salt = F.pmod(F.xxhash64(F.col(id_column)), F.lit(SALTS)).cast("int")
    rows = docs.select(F.col(id_column), normal_text(F.col(text_column)).alias("_text"), salt.alias("_salt"))
    rows = rows.withColumn("digest", F.sha2(F.col("_text"), 256))
    parts = rows.groupBy("digest", "_salt", "_text").agg(F.max(id_column).alias("_best"), F.count("*").alias("_rows"))
    groups = parts.groupBy("digest", "_text").agg(
        F.max("_best").alias("keep_id"),
        F.sum("_rows").alias("group_size"),
        F.bit_or(F.expr("shiftleft(1, _salt)")).alias("_salts"),
    )
    salts = F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)), lambda k: F.expr("true") & (F.getbit("_salts", k) == 1))
    winners = groups.select("digest", "keep_id", "group_size", F.explode(salts).alias("_salt"))
    members = rows.select(id_column, "digest", "_salt")
    return members.join(winners, ["digest", "_salt"]).select(
        id_column,
        "keep_id",
        "group_size",
        F.coalesce(F.col(id_column) == F.col("keep_id"), F.lit(False)).alias("kept"),
        "digest",
    )
