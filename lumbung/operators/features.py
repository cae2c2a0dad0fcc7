"""Feature engineering: scaling, binning, category encodings and hashed text features.

Scalers are fitted like MLlib's: one aggregate job computes their statistics,
which are then inlined as literals.  Category indexes are computed by Spark as a small table of distinct
values joined back to the rows; the join is left to adaptive execution, which
broadcasts the table only when its measured size is under the broadcast
threshold and falls back to a shuffle join otherwise.  Hashed term counts use
MLlib's ``HashingTF`` (MurmurHash3 of the UTF-8 bytes, seed 42) and stay on the
JVM; inverse document frequencies are counted with a grouped aggregate.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumbung.functions.text import ml_tokens
from lumbung.session import store


def column_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, dict[str, Column]]:
    """Mean, sample sd, min and max of each column, as literal columns.

    One aggregate job over ``df`` computes every statistic (partial
    aggregates per task, one small merge); the four numbers per column are
    then inlined into the plan, as a fitted scaler would hold them.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__sd"),
            F.min(x).alias(f"{c}__lo"),
            F.max(x).alias(f"{c}__hi"),
        ]
    row = df.agg(*aggs).first()
    return {c: {k: F.lit(row[f"{c}__{k}"]).cast("double") for k in ("mean", "sd", "lo", "hi")} for c in cols}


def scale(
    df: DataFrame,
    cols: Sequence[str],
    standard: str | None = None,
    unit_variance: str | None = None,
    min_max: str | None = None,
) -> DataFrame:
    """Add scaled copies of numeric columns, named by the given suffixes.

    * ``standard``: ``(x - mean) / sample_sd``; zero or undefined spread gives 0.
    * ``unit_variance``: ``x / sample_sd``, not centred; zero or undefined spread gives 0.
    * ``min_max``: ``(x - min) / (max - min)``; a constant column gives 0.5.
    """
    stats = column_stats(df, cols)
    out = {}
    for c in cols:
        s, x = stats[c], F.col(c).cast("double")
        flat = s["sd"].isNull() | (s["sd"] == 0)
        if standard is not None:
            out[c + standard] = F.when(flat, F.lit(0.0)).otherwise((x - s["mean"]) / s["sd"])
        if unit_variance is not None:
            out[c + unit_variance] = F.when(flat, F.lit(0.0)).otherwise(x / s["sd"])
        if min_max is not None:
            out[c + min_max] = F.when(s["hi"] == s["lo"], F.lit(0.5)).otherwise((x - s["lo"]) / (s["hi"] - s["lo"]))
    return df.withColumns(out)


def scale_zscore(df: DataFrame, cols: Iterable[str], suffix: str = "_std") -> DataFrame:
    return scale(df, list(cols), standard=suffix)


def scale_unit_variance(df: DataFrame, cols: Iterable[str], suffix: str = "_s") -> DataFrame:
    return scale(df, list(cols), unit_variance=suffix)


def scale_min_max(df: DataFrame, cols: Iterable[str], suffix: str = "_norm") -> DataFrame:
    return scale(df, list(cols), min_max=suffix)


def bucket_index(col: Column, splits: Sequence[float]) -> Column:
    """Bin index for explicit, increasing edges: ``[s_i, s_i+1)``, last bin closed.

    Values outside the edges and nulls give null (MLlib's ``Bucketizer``
    would raise instead).  Infinite edges are allowed.
    """
    n = len(splits) - 1
    expr = F.lit(None).cast("double")
    # Build from the last bin down so that the first matching edge wins.
    for i in reversed(range(n)):
        lo, hi = splits[i], splits[i + 1]
        if i == n - 1:
            cond = (col >= F.lit(lo)) & (col <= F.lit(hi))
        else:
            cond = (col >= F.lit(lo)) & (col < F.lit(hi))
        expr = F.when(cond, F.lit(float(i))).otherwise(expr)
    return expr


def label_codes(index: Column, labels: Sequence[str]) -> Column:
    """Name bin ``i`` as ``labels[i]``; a null index keeps a null label."""
    expr = F.lit(None).cast("string")
    for i in reversed(range(len(labels))):
        expr = F.when(index == F.lit(float(i)), F.lit(labels[i])).otherwise(expr)
    return expr


def category_index_table(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values of ``col`` numbered from 0 by falling row count.

    Ties go to the smaller value in binary order.  Columns: the value, ``rows``,
    ``index`` (double) and ``categories`` (the number of distinct values).  The
    numbering runs over the aggregated table, one row per distinct value.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("rows"))
    order = Window.orderBy(F.desc("rows"), F.asc(col))
    return counts.select(
        col,
        "rows",
        (F.row_number().over(order) - 1).cast("double").alias("index"),
        F.count("*").over(Window.partitionBy()).alias("categories"),
    )


def one_hot_array(index: Column, categories: Column) -> Column:
    """Indicator array of length ``categories - 1``; the last index is all zeros."""
    return F.when(
        index.isNotNull(),
        F.transform(
            F.array_repeat(F.lit(0.0), (categories - 1).cast("int")),
            lambda _, i: F.when(i == index.cast("int"), F.lit(1.0)).otherwise(F.lit(0.0)),
        ),
    )


def index_and_one_hot(
    df: DataFrame, col: str, index_col: str, ohe_col: str | None = None
) -> DataFrame:
    """Add the frequency-ordered index of ``col`` and, optionally, its one-hot array.

    Nulls get a null index and a null array.  The index table is joined on
    the value with a left join (null values never match).  It is stored
    first: the planner then knows that it is small and broadcasts it, instead
    of moving all rows of a frequent value to one task.
    """
    table = store(
        category_index_table(df, col).select(
            F.col(col).alias("__value"),
            F.col("index").alias(index_col),
            F.col("categories").alias("__categories"),
        ),
        "categories",
    )
    out = df.join(table, df[col] == table["__value"], "left")
    if ohe_col is not None:
        out = out.withColumn(ohe_col, one_hot_array(F.col(index_col), F.col("__categories")))
    return out.drop("__value", "__categories")


def hashed_term_counts(df: DataFrame, tokens_col: str, out: str, num_features: int = 20) -> DataFrame:
    """Raw term counts of a token array in ``num_features`` hashed buckets (a sparse vector)."""
    return HashingTF(inputCol=tokens_col, outputCol=out, numFeatures=num_features).transform(df)


def idf_weights(df: DataFrame, tf_col: str, num_features: int) -> list[float]:
    """``ln((N + 1) / (df_b + 1))`` for every bucket ``b``, fitted over all rows of ``df``.

    ``N`` counts every row (empty documents included) and ``df_b`` the rows
    with a non-zero count in bucket ``b``.  The counting is a grouped
    aggregate over the non-zero buckets (partial per task); only
    ``num_features`` numbers reach the driver, as in a fitted IDF model.
    """
    # Position 0 carries a 1 for every row, so one grouped count yields N
    # (position 0) and every df_b (position b + 1) in a single pass.
    marked = F.concat(F.array(F.lit(1.0)), vector_to_array(F.col(tf_col)))
    present = df.select(F.posexplode(marked).alias("p", "w")).where(F.col("w") > 0)
    freq = {r.p: r.c for r in present.groupBy("p").agg(F.count("*").alias("c")).collect()}
    n = freq.get(0, 0)
    return [math.log((n + 1) / (freq.get(b + 1, 0) + 1)) for b in range(num_features)]


def weighted_array(tf_col: str, weights: list[float]) -> Column:
    """Dense array ``tf[b] * weights[b]`` of a count vector."""
    w = F.array(*[F.lit(x) for x in weights])
    return F.zip_with(vector_to_array(F.col(tf_col)), w, lambda a, b: a * b)


def text_tfidf_array(df: DataFrame, text_col: str, out: str, num_features: int = 20) -> DataFrame:
    """Dense TF-IDF array of a text column: tokens, hashed counts, IDF fitted over ``df``.

    The fit reads only the text column of ``df``; the fitted weights
    (``num_features`` numbers) then scale every row's counts.
    """

    def counts(d: DataFrame) -> DataFrame:
        tokens = d.withColumn("__tokens", ml_tokens(F.col(text_col)))
        return hashed_term_counts(tokens, "__tokens", "__tf", num_features)

    weights = idf_weights(counts(df.select(text_col)), "__tf", num_features)
    return counts(df).withColumn(out, weighted_array("__tf", weights)).drop("__tokens", "__tf")
