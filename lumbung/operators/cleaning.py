"""Cleaning operators: null profiles, imputation, de-duplication, recoding, repair.

Global statistics (a column mean) are computed by one aggregate job, with
partial aggregates in every task, and the resulting numbers are inlined into
the plan as literals, the way a fitted MLlib imputer holds them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def null_profile(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """One row: for each column, the number of rows where it is null.

    A single aggregate pass; NaN and empty strings are values, not nulls.
    """
    cols = list(cols) if cols is not None else df.columns
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])


def _is_nan_capable(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, (DoubleType, FloatType))


def _mean_input(df: DataFrame, col: str) -> Column:
    value = F.col(col)
    if _is_nan_capable(df, col):
        value = F.when(~F.isnan(value), value)
    return value


def column_means(df: DataFrame, cols: Iterable[str]) -> dict[str, Column]:
    """Means of the non-null values of each column, from one aggregate job, as literals.

    NaN is left out so that one NaN cannot poison a fill value.
    """
    cols = list(cols)
    row = df.agg(*[F.avg(_mean_input(df, c)).alias(c) for c in cols]).first()
    return {c: F.lit(row[c]).cast("double") for c in cols}


def impute_mean(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Fill nulls with the column mean over all rows, as they stand.

    Integer columns take the mean truncated toward zero (the cast truncates);
    float columns keep their own type.  A column with no values stays null.
    NaN is a value and stays, but does not count towards the mean.
    """
    cols = list(cols)
    means = column_means(df, cols)
    fills = {c: F.coalesce(F.col(c), means[c].cast(df.schema[c].dataType)) for c in cols}
    return df.withColumns(fills)


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls with a constant per column; empty strings are kept."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def drop_duplicates(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Collapse rows equal in ``subset`` (all columns by default); null equals null.

    Planned as a hash aggregate with a map-side partial step, so a row
    repeated millions of times is collapsed before the shuffle.
    """
    return df.dropDuplicates(list(subset) if subset is not None else None)


def dedup_keep_lowest(df: DataFrame, id_col: str) -> DataFrame:
    """Rows equal in every column except ``id_col`` are one entity; keep its lowest id.

    One grouped aggregate over the other columns (null equals null), with a
    partial aggregate before the shuffle.
    """
    others = [c for c in df.columns if c != id_col]
    return df.groupBy(*others).agg(F.min(id_col).alias(id_col)).select(*df.columns)


def recode_values(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace exact-match aliases with canonical values; other values pass through."""
    expr = F.col(col)
    for alias, canonical in mapping.items():
        expr = F.when(F.col(col) == F.lit(alias), F.lit(canonical)).otherwise(expr)
    return df.withColumn(col, expr)


def repair_sign(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace negative noise with its magnitude; null stays null."""
    return df.withColumns({c: F.abs(F.col(c)) for c in cols})


def lower_case(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Lower-case text columns (no trimming)."""
    return df.withColumns({c: F.lower(F.col(c)) for c in cols})
