"""Sales topic jobs in batch form: decode, encode, revenue, time parts, totals, medians.

The topic is read as a table with the columns a topic source delivers
(``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``).
Only records of the sales topic count.  Totals and medians are grouped
aggregates with a map-side partial step, so the product that carries a
large share of the messages is pre-aggregated in every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.functions.sales import SALES_TOPIC, decode_sales, encode_sale, revenue, wall_clock_time
from lumbung.operators.columns import date_parts
from lumbung.operators.stats import grouped_quantile_approx
from lumbung.sources.tables import read_table

MEDIAN_REL_ERROR = 0.01


def read_topic(spark: SparkSession, data_dir: str, topic: str = SALES_TOPIC) -> DataFrame:
    """Records of one topic from the message table (the topic filter reaches the scan)."""
    return read_table(spark, data_dir, "txn_messages").where(F.col("topic") == topic)


def transaction_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_sales(read_topic(spark, data_dir))


def transaction_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded sales written back as UTF-8 JSON messages, null fields kept."""
    return transaction_decode(spark, data_dir).select("partition", "offset", encode_sale().alias("value"))


def with_revenue(sales: DataFrame) -> DataFrame:
    return sales.withColumn("revenue", revenue(F.col("price"), F.col("quantity")))


def transaction_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = with_revenue(transaction_decode(spark, data_dir))
    return sales.select("partition", "offset", "product", "price", "quantity", "revenue")


def time_parts(sales: DataFrame) -> DataFrame:
    """Strict wall-clock event time and its year, month and weekday (Sunday is 1)."""
    t = wall_clock_time(F.col("timestamp"))
    parts = date_parts(t)
    return sales.select(
        "partition", "offset", t.alias("event_time"), *[parts[p].alias(p) for p in ("year", "month", "weekday")]
    )


def transaction_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_parts(transaction_decode(spark, data_dir))


def sale_totals(sales: DataFrame) -> DataFrame:
    """Total quantity and revenue per product (null product is one group).

    Works unchanged on a batch or a streaming DataFrame of decoded sales.
    """
    return with_revenue(sales).groupBy("product").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"),
        F.sum("revenue").alias("total_revenue"),
    )


def sales_totals_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return sale_totals(transaction_decode(spark, data_dir))


def sales_revenue_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: revenue count and a median within relative rank error 0.01."""
    sales = with_revenue(transaction_decode(spark, data_dir))
    medians = grouped_quantile_approx(sales, ["product"], "revenue", 0.5, MEDIAN_REL_ERROR, "median_revenue")
    return medians.withColumn("median_revenue", F.col("median_revenue").cast("bigint"))


# Reference SQL (DuckDB dialect).  A message decodes only when it is a JSON
# object; an INT field takes a JSON integer within 32 bits, a text field any
# non-null JSON value as text.
DECODED_SALES_CTE = r"""
WITH m AS (SELECT "partition", "offset", timestamp AS broker_time, decode(value) AS s
           FROM txn_messages WHERE topic = 'store-transactions'),
j AS (SELECT "partition", "offset", broker_time,
             CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' THEN CAST(s AS JSON) END AS j FROM m),
d AS (SELECT "partition", "offset", broker_time,
  CASE WHEN json_type(j, '$.transaction_id') IN ('BIGINT', 'UBIGINT')
        AND CAST(json_extract_string(j, '$.transaction_id') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
       THEN CAST(json_extract_string(j, '$.transaction_id') AS INTEGER) END AS transaction_id,
  CASE WHEN json_type(j, '$.product') <> 'NULL' THEN json_extract_string(j, '$.product') END AS product,
  CASE WHEN json_type(j, '$.price') IN ('BIGINT', 'UBIGINT')
        AND CAST(json_extract_string(j, '$.price') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
       THEN CAST(json_extract_string(j, '$.price') AS INTEGER) END AS price,
  CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT')
        AND CAST(json_extract_string(j, '$.quantity') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
       THEN CAST(json_extract_string(j, '$.quantity') AS INTEGER) END AS quantity,
  CASE WHEN json_type(j, '$.timestamp') <> 'NULL' THEN json_extract_string(j, '$.timestamp') END AS timestamp
  FROM j)
"""

DECODED_SALES_SQL = DECODED_SALES_CTE + """
SELECT "partition", "offset", transaction_id, product, price, quantity, timestamp FROM d
"""

SALE_REVENUE_SQL = DECODED_SALES_CTE + """
SELECT "partition", "offset", product, price, quantity, CAST(price AS BIGINT) * quantity AS revenue FROM d
"""

SALE_TIME_PARTS_SQL = DECODED_SALES_CTE + r"""
, t AS (SELECT "partition", "offset",
          CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
               THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time FROM d)
SELECT "partition", "offset", event_time, CAST(year(event_time) AS INTEGER) AS year,
       CAST(month(event_time) AS INTEGER) AS month, CAST(dayofweek(event_time) + 1 AS INTEGER) AS weekday FROM t
"""

PRODUCT_TOTALS_SQL = DECODED_SALES_CTE + """
SELECT product, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(CAST(price AS BIGINT) * quantity) AS BIGINT) AS total_revenue
FROM d GROUP BY product
"""

HOURLY_PRODUCT_TOTALS_SQL = DECODED_SALES_CTE + r"""
, t AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                       THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time FROM d)
SELECT date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       product, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(CAST(price AS BIGINT) * quantity) AS BIGINT) AS total_revenue
FROM t WHERE event_time IS NOT NULL GROUP BY ALL
"""
