"""Reading the workload's Parquet tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; columns are pruned and filters pushed by Spark."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_table(spark: SparkSession, path: str, schema: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Load a table and, with ``schema``, cast each declared field to its type.

    Casting per field (``try_cast``) turns text that does not fit into null
    instead of failing the job; the columns come out in the declared order.
    """
    df = spark.read.format(fmt).load(path)
    if schema is None:
        return df
    fields = [part.strip().split(" ", 1) for part in schema.split(",")]
    return df.select(*[F.col(name).try_cast(dtype).alias(name) for name, dtype in fields])


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or of every file below a folder (column ``value``)."""
    return spark.read.option("recursiveFileLookup", "true").text(path)
