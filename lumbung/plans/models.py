"""Model jobs: salary regression, churn classification and shopper clustering."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.operators import models
from lumbung.operators.models import complete_rows, final_stage
from lumbung.sources.tables import read_table

SALARY_FEATURES = ["experience", "age"]
CHURN_FEATURES = ["usage_duration", "complaints"]
SHOPPER_FEATURES = ["income", "score"]
CLUSTERS = 3
CLUSTER_SEED = 1
FOLDS = 5
MOST_CLUSTERS = 8
# Starts tried for a clustering that must not cost more than one with fewer clusters.
CLUSTER_STARTS = 20


def salary_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    return models.linear_fit(read_table(spark, data_dir, "salary_survey"), SALARY_FEATURES, "salary")


def salary_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients, intercept, training RMSE and training rows."""
    return _salary_summary(spark, salary_model(spark, data_dir))


def _salary_summary(spark: SparkSession, model: PipelineModel) -> DataFrame:
    lr = final_stage(model)
    s = lr.summary
    coef = [float(c) for c in lr.coefficients]
    row = (coef[0], coef[1], float(lr.intercept), float(s.rootMeanSquaredError), int(s.numInstances))
    return spark.createDataFrame(
        [row], "coef_experience double, coef_age double, intercept double, rmse double, rows bigint"
    )


def salary_regression_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted salary for survey rows without one (and with both features)."""
    model = salary_model(spark, data_dir)
    survey = read_table(spark, data_dir, "salary_survey")
    unscored = complete_rows(survey.where(F.col("salary").isNull()), SALARY_FEATURES)
    return model.transform(unscored).select("resp_id", "experience", "age", "prediction")


def run_salary_regression(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Job: fit the salary model once, save it (assembler and feature order included), return its summary."""
    model = salary_model(spark, data_dir)
    model.write().save(model_dir)
    return _salary_summary(spark, model)


def churn_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    return models.logistic_fit(read_table(spark, data_dir, "churn_accounts"), CHURN_FEATURES, "churn")


def churn_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic coefficients and intercept by maximum likelihood."""
    lr = final_stage(churn_model(spark, data_dir))
    coef = [float(c) for c in lr.coefficients]
    return spark.createDataFrame(
        [(coef[0], coef[1], float(lr.intercept))],
        "coef_usage_duration double, coef_complaints double, intercept double",
    )


def churn_logistic_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class and both class probabilities for every training account."""
    model = churn_model(spark, data_dir)
    accounts = complete_rows(read_table(spark, data_dir, "churn_accounts"), CHURN_FEATURES)
    scored = models.probability_columns(model.transform(accounts))
    return scored.select(
        "account_id",
        "churn",
        "probability_0",
        "probability_1",
        F.when(F.col("probability_1") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def churn_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold of accounts: how well a model fitted to the other folds predicts their churn.

    ``auc`` is null when the fold lacks a class.  Equal probabilities count half.
    """
    accounts = complete_rows(read_table(spark, data_dir, "churn_accounts"), CHURN_FEATURES)
    accounts = accounts.withColumn("fold", F.pmod("account_id", F.lit(FOLDS)).cast("int"))
    sizes = {r.fold: r for r in accounts.groupBy("fold").agg(F.count("*").alias("rows"), F.sum("churn").alias("churned")).collect()}
    total = sum(r.rows for r in sizes.values())
    # All distinct scores are thresholds, so the area under the curve is exact.
    area = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    rows = []
    for fold, size in sorted(sizes.items()):
        model = models.logistic_fit(accounts.where(F.col("fold") != fold), CHURN_FEATURES, "churn")
        scored = model.transform(accounts.where(F.col("fold") == fold)).select(
            vector_to_array("rawPrediction")[1].alias("score"), F.col("churn").cast("double").alias("label")
        )
        # -ln of the actual class's probability, from the log odds of that class.
        odds = F.when(F.col("label") == 1, F.col("score")).otherwise(-F.col("score"))
        loss = scored.agg(F.avg(F.log1p(F.exp(-F.abs(odds))) + F.greatest(-odds, F.lit(0.0)))).first()[0]
        auc = area.evaluate(scored) if 0 < size.churned < size.rows else None
        rows.append((fold, total - size.rows, size.rows, auc, loss))
    return spark.createDataFrame(rows, "fold int, train_rows bigint, test_rows bigint, auc double, log_loss double")


def shopper_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    return models.kmeans_fit(read_table(spark, data_dir, "mall_shoppers"), SHOPPER_FEATURES, CLUSTERS, CLUSTER_SEED)


def _assign(centres: list[tuple[float, ...]], shoppers: DataFrame) -> DataFrame:
    points = complete_rows(shoppers, SHOPPER_FEATURES)
    return points.withColumn("cluster", models.nearest_centre(SHOPPER_FEATURES, centres))


def _centre_table(spark: SparkSession, data_dir: str, model: PipelineModel) -> DataFrame:
    centres = models.numbered_centres(model)
    centre_rows = spark.createDataFrame(
        [(number, *centre) for number, centre in enumerate(centres)], "cluster int, income double, score double"
    )
    sizes = _assign(centres, read_table(spark, data_dir, "mall_shoppers")).groupBy("cluster").agg(
        F.count("*").alias("rows")
    )
    return centre_rows.join(sizes, "cluster", "left").select(
        "cluster", "income", "score", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def shopper_kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster centres numbered by ascending income then score, with their sizes."""
    return _centre_table(spark, data_dir, shopper_model(spark, data_dir))


def shopper_kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest fitted centre for every shopper with both features."""
    centres = models.numbered_centres(shopper_model(spark, data_dir))
    assigned = _assign(centres, read_table(spark, data_dir, "mall_shoppers"))
    return assigned.select("customer_id", "income", "score", "cluster")


def _cheapest_start(shoppers: DataFrame, clusters: int, limit: float) -> tuple[list[tuple[float, ...]], float]:
    """Centres and cost of the first start that costs at most ``limit``."""
    for seed in range(CLUSTER_SEED, CLUSTER_SEED + CLUSTER_STARTS):
        model = models.kmeans_fit(shoppers, SHOPPER_FEATURES, clusters, seed)
        cost = models.final_stage(model).summary.trainingCost
        if cost <= limit:
            return models.numbered_centres(model), cost
    raise RuntimeError(f"no clustering with {clusters} clusters costs less than one with fewer")


def shopper_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusterings with two to eight clusters, and the number of clusters that separates shoppers best.

    ``ratio`` compares the spread between clusters with the spread within
    them, each per degree of freedom; the greatest one is ``chosen``.
    """
    points = complete_rows(read_table(spark, data_dir, "mall_shoppers"), SHOPPER_FEATURES).select(*SHOPPER_FEATURES)
    distinct = points.distinct().limit(MOST_CLUSTERS + 1).count()
    fitted, cost = {}, float("inf")
    for k in range(2, min(MOST_CLUSTERS + 1, distinct)):
        fitted[k], cost = _cheapest_start(points, k, cost)
    schema = "k int, cluster int, income double, score double"
    centres = spark.createDataFrame([(k, i, *c) for k, found in fitted.items() for i, c in enumerate(found)], schema)
    if not fitted:
        return centres.selectExpr("*", "0L AS rows", "0D AS cost", "0D AS ratio", "false AS chosen")
    # One pass assigns every point in all clusterings.
    places = [F.struct(F.lit(k).alias("k"), models.nearest_centre(SHOPPER_FEATURES, c).alias("cluster")) for k, c in fitted.items()]
    assigned = points.select(*SHOPPER_FEATURES, F.inline(F.array(*places)))
    assigned = assigned.groupBy("k", "cluster").agg(
        F.count("*").alias("rows"), *[F.sum(F.col(c).cast("double")).alias(f"sum_{c}") for c in SHOPPER_FEATURES],
        *[F.var_pop(c).alias(f"var_{c}") for c in SHOPPER_FEATURES],
    )
    parts = centres.join(assigned, ["k", "cluster"])
    spread = [F.col("rows") * (F.col(f"var_{c}") + F.pow(F.col(f"sum_{c}") / F.col("rows") - F.col(c), 2)) for c in SHOPPER_FEATURES]
    costs = parts.withColumn("spread", reduce(lambda a, b: a + b, spread)).groupBy("k").agg(F.sum("spread").alias("cost"))
    whole = points.agg(
        F.count("*").alias("n"), reduce(lambda a, b: a + b, [F.var_pop(c) for c in SHOPPER_FEATURES]).alias("variance")
    ).first()
    between = (F.lit(whole.n * whole.variance) - F.col("cost")) / (F.col("k") - 1)
    costs = costs.withColumn("ratio", between / (F.col("cost") / (F.lit(whole.n) - F.col("k"))))
    best = costs.agg(F.max_by("k", F.struct("ratio", -F.col("k"))).alias("best"))
    return parts.join(costs, "k").select(
        "k", "cluster", "income", "score", "rows", "cost", "ratio", (F.col("k") == best.scalar()).alias("chosen")
    )


def run_shopper_clustering(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Job: fit the shopper clusters once, save the model, return its numbered centres."""
    model = shopper_model(spark, data_dir)
    model.write().save(model_dir)
    return _centre_table(spark, data_dir, model)


# Reference SQL (DuckDB dialect): two-feature least squares in closed form
# from covariances, b = S^-1 c, and the intercept from the means.
LEAST_SQUARES_SQL = """
WITH t AS (SELECT CAST(salary AS DOUBLE) AS y, CAST(experience AS DOUBLE) AS x1, CAST(age AS DOUBLE) AS x2
           FROM salary_survey WHERE salary IS NOT NULL AND experience IS NOT NULL AND age IS NOT NULL),
m AS (SELECT covar_samp(x1, x1) AS s11, covar_samp(x2, x2) AS s22, covar_samp(x1, x2) AS s12,
             covar_samp(x1, y) AS s1y, covar_samp(x2, y) AS s2y, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my,
             count(*) AS n FROM t),
b AS (SELECT (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1,
             (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2, m1, m2, my, n FROM m),
c AS (SELECT b1, b2, my - b1 * m1 - b2 * m2 AS b0, n FROM b)
SELECT b1 AS coef_experience, b2 AS coef_age, b0 AS intercept,
       sqrt(avg((y - (b0 + b1 * x1 + b2 * x2)) * (y - (b0 + b1 * x1 + b2 * x2)))) AS rmse, n AS rows
FROM t, c GROUP BY b1, b2, b0, n
"""

LEAST_SQUARES_SCORES_SQL = """
WITH t AS (SELECT CAST(salary AS DOUBLE) AS y, CAST(experience AS DOUBLE) AS x1, CAST(age AS DOUBLE) AS x2
           FROM salary_survey WHERE salary IS NOT NULL AND experience IS NOT NULL AND age IS NOT NULL),
m AS (SELECT covar_samp(x1, x1) AS s11, covar_samp(x2, x2) AS s22, covar_samp(x1, x2) AS s12,
             covar_samp(x1, y) AS s1y, covar_samp(x2, y) AS s2y, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my FROM t),
b AS (SELECT (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1,
             (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2, m1, m2, my FROM m),
c AS (SELECT b1, b2, my - b1 * m1 - b2 * m2 AS b0 FROM b)
SELECT resp_id, experience, age, b0 + b1 * experience + b2 * age AS prediction
FROM salary_survey, c WHERE salary IS NULL AND experience IS NOT NULL AND age IS NOT NULL
"""
