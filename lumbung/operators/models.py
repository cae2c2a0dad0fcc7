"""MLlib model fitting and scoring: least squares, logistic regression, k-means.

Each fit is a ``Pipeline`` of a ``VectorAssembler`` and the estimator, so a
saved model carries its feature order and scores new rows with the same
assembly.  Fitting runs distributed aggregations (normal equations, L-BFGS
gradients, Lloyd iterations); only model-sized results reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = "features"


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every column in ``cols`` is non-null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def _assembler(features: Sequence[str], out: str = FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=out)


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = FEATURES) -> DataFrame:
    """Pack numeric columns, in order, into one vector column (a null input raises)."""
    return _assembler(cols, out).transform(df)


def linear_fit(df: DataFrame, features: Sequence[str], label: str) -> PipelineModel:
    """Unpenalised least squares with an intercept (solved by normal equations)."""
    lr = LinearRegression(featuresCol=FEATURES, labelCol=label, regParam=0.0, solver="normal")
    data = complete_rows(df, [*features, label]).withColumn(label, F.col(label).cast("double"))
    return Pipeline(stages=[_assembler(features), lr]).fit(data)


def logistic_fit(df: DataFrame, features: Sequence[str], label: str) -> PipelineModel:
    """Unpenalised binary logistic regression by maximum likelihood (L-BFGS, tight tolerance)."""
    lr = LogisticRegression(
        featuresCol=FEATURES, labelCol=label, regParam=0.0, maxIter=200, tol=1e-10, family="binomial"
    )
    data = complete_rows(df, [*features, label]).withColumn(label, F.col(label).cast("double"))
    model = Pipeline(stages=[_assembler(features), lr]).fit(data)
    _check_converged(final_stage(model).summary.totalIterations, lr.getMaxIter())
    return model


def _check_converged(iterations: int, limit: int) -> None:
    if iterations >= limit:
        raise RuntimeError(f"the fit has not converged after {limit} iterations")


def kmeans_fit(df: DataFrame, features: Sequence[str], k: int = 3, seed: int = 1) -> PipelineModel:
    """Euclidean k-means on unscaled features, iterated until the centres rest (moves below 1e-6)."""
    km = KMeans(featuresCol=FEATURES, k=k, seed=seed, maxIter=300, tol=1e-6)
    model = Pipeline(stages=[_assembler(features), km]).fit(complete_rows(df, features))
    _check_converged(final_stage(model).summary.numIter, km.getMaxIter())
    return model


def final_stage(model: PipelineModel):
    return model.stages[-1]


def numbered_centres(model: PipelineModel) -> list[tuple[float, ...]]:
    """Fitted cluster centres by ascending coordinates (a stable numbering)."""
    return sorted(tuple(float(x) for x in centre) for centre in final_stage(model).clusterCenters())


def nearest_centre(features: Sequence[str], centres: Sequence[tuple[float, ...]]) -> Column:
    """Number of the nearest centre; of equally near ones the lowest."""
    distances = F.array(
        *[sum((F.pow(F.col(name) - F.lit(x), 2) for name, x in zip(features, centre)), F.lit(0.0)) for centre in centres]
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def probability_columns(df: DataFrame, prob_col: str = "probability") -> DataFrame:
    """Split a class-probability vector into ``probability_0`` and ``probability_1``."""
    arr = vector_to_array(F.col(prob_col))
    return df.withColumns({"probability_0": arr[0], "probability_1": arr[1]})
