"""Keyed tables: the latest write of each key wins.

Spark enforces no primary keys, so an upsert is expressed as a grouped
aggregate: per key, the maximum of a struct that leads with the ordering
columns and carries the rest of the row.  Struct order compares field by
field with null lowest, which gives the tie-breaks directly.  The aggregate
is partial before the shuffle, so a key written very often costs one
partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that is greatest in ``order`` (then in the remaining columns)."""
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    winner = F.max(F.struct(*order, *rest)).alias("w")
    picked = df.groupBy(*keys).agg(winner)
    return picked.select(*keys, *[F.col("w")[c].alias(c) for c in order + rest]).select(*df.columns)


def upsert_by_key(base: DataFrame, updates: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Apply ``updates`` to ``base``; re-applying the same updates changes nothing."""
    return latest_by_key(base.unionByName(updates), keys, order)


def write_keyed(writes: DataFrame, folder: str, keys: Sequence[str], order: Sequence[str], parts: int = 64) -> None:
    """Apply ``writes`` to the keyed table stored at ``folder``, rewriting only the parts that hold their keys.

    A key's part follows from its hash.  The latest write of each key wins, as
    in :func:`upsert_by_key`, so writes may be repeated and come in any order.
    A table keeps the number of ``parts`` that it was begun with; choose it so
    that a part fits into a few files.  While a job replaces its parts, readers
    may see some of them old and some new, and a job that dies then can leave
    one missing: keep the previous copy of a table that cannot be rebuilt.
    """
    part = f"part_of_{parts}"
    new = latest_by_key(writes, keys, order).withColumn(part, F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int"))
    touched = [row[part] for row in new.select(part).distinct().collect()]  # at most ``parts`` numbers
    try:
        stored = writes.sparkSession.read.parquet(folder)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
    else:
        if part not in stored.columns:
            raise ValueError(f"the table at {folder} has another number of parts than {parts}")
        new = upsert_by_key(stored.where(F.col(part).isin(touched)), new, [*keys, part], order)
    new.repartition(part).write.partitionBy(part).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(folder)


def read_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """The table written by :func:`write_keyed`."""
    stored = spark.read.parquet(folder)
    return stored.drop(*[name for name in stored.columns if name.startswith("part_of_")])
