"""Session-level helpers: where jobs may put checkpoints and scratch tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Lineage cuts, streaming checkpoints and intermediate tables go below it.
    A cluster names a shared file system here; the library never falls back
    to a machine-local temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach before running jobs that need scratch space"
        )
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name below :func:`shared_dir` for one run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register ``spark.checkpoint.dir`` with the context so ``checkpoint()`` works."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    Used where one cleaned table feeds several jobs (statistics, category
    tables, the final projection): the cleaning shuffle runs once and the
    lineage is cut, so a lost executor re-reads the copy instead of
    recomputing the pipeline.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet to the shared folder and continue from the written copy.

    Unlike :func:`materialize`, later jobs read only the columns they need,
    and the planner knows the copy's true size, so it can broadcast a small one.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
