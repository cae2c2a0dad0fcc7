"""Product records: null profile, category numbering and the product preparation job.

The preparation order is fixed: fill units sold and rating from the raw
means, collapse exact repeats, repair rating signs, lower-case the stock
status, scale three numeric columns by their sample standard deviation (not
centred), extract the release month and encode category and stock status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.operators.cleaning import drop_duplicates, impute_mean, lower_case, null_profile, repair_sign
from lumbung.operators.features import category_index_table, index_and_one_hot, scale_unit_variance
from lumbung.session import store
from lumbung.sources.tables import read_table

TABLE = "produk"
COLUMNS = ["id_produk", "nama_produk", "kategori", "harga", "rating", "terjual", "tgl_rilis", "status_stok"]
OUTPUT_COLUMNS = [
    "id_produk", "nama_produk", "kategori", "harga", "rating", "terjual", "status_stok", "bulan_rilis",
    "harga_s", "rating_s", "terjual_s", "kategori_index", "status_index", "kategori_ohe", "status_ohe",
]


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE).select(*COLUMNS)


def product_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every product column, in one pass."""
    return null_profile(read_products(spark, data_dir))


def product_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw categories with their row counts, numbered by falling frequency."""
    table = category_index_table(read_products(spark, data_dir), "kategori")
    return table.select("kategori", "rows", F.col("index").alias("kategori_index"))


def clean_product_rows(raw: DataFrame) -> DataFrame:
    """Fill units and ratings, drop repeated rows, repair rating signs, lower-case the stock status."""
    filled = impute_mean(raw, ["terjual", "rating"])
    return lower_case(repair_sign(drop_duplicates(filled), ["rating"]), ["status_stok"])


def prepare_product_rows(raw: DataFrame) -> DataFrame:
    """The product preparation pipeline over a product DataFrame."""
    cleaned = store(clean_product_rows(raw), "products")
    scaled = scale_unit_variance(cleaned, ["harga", "rating", "terjual"], "_s")
    month = F.month(F.try_to_date(F.col("tgl_rilis"), "yyyy-MM-dd"))
    dated = scaled.withColumn("bulan_rilis", month)
    encoded = index_and_one_hot(dated, "kategori", "kategori_index", "kategori_ohe")
    encoded = index_and_one_hot(encoded, "status_stok", "status_index", "status_ohe")
    return encoded.select(*OUTPUT_COLUMNS)


def prepare_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_product_rows(read_products(spark, data_dir))


def summarize_products(cleaned: DataFrame) -> DataFrame:
    """Products, units sold and mean rating per category and stock status (nulls form groups)."""
    return cleaned.groupBy("kategori", "status_stok").agg(
        F.count("*").alias("products"),
        F.sum("terjual").alias("units_sold"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
    )


def product_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the prepared products per category and normalized stock status."""
    return summarize_products(clean_product_rows(read_products(spark, data_dir)))


def run_prepare_products(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Job: prepare the product records and write the table."""
    prepare_products(spark, data_dir).write.mode("errorifexists").parquet(output_dir)


# Reference SQL (DuckDB dialect) for the product queries.
PRODUCT_NULL_COUNTS_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in COLUMNS
) + " FROM produk"

CATEGORY_FREQUENCY_INDEX_SQL = """
SELECT kategori, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, kategori) - 1 AS DOUBLE) AS kategori_index
FROM produk WHERE kategori IS NOT NULL GROUP BY kategori
"""

PREPARED_ROWS_CTE = """
WITH means AS (SELECT CAST(trunc(avg(terjual)) AS BIGINT) AS t, CAST(avg(rating) AS FLOAT) AS r FROM produk),
filled AS (
  SELECT id_produk, nama_produk, kategori, harga, coalesce(rating, (SELECT r FROM means)) AS rating,
         coalesce(terjual, (SELECT t FROM means)) AS terjual, tgl_rilis, status_stok FROM produk),
d AS (SELECT DISTINCT * FROM filled),
c AS (SELECT id_produk, nama_produk, kategori, harga, abs(rating) AS rating, terjual, tgl_rilis,
             lower(status_stok) AS status_stok FROM d)
"""

CATEGORY_STATUS_SUMMARY_SQL = PREPARED_ROWS_CTE + """
SELECT kategori, status_stok, count(*) AS products, sum(terjual) AS units_sold,
       avg(CAST(rating AS DOUBLE)) AS mean_rating
FROM c GROUP BY kategori, status_stok
"""

PREPARED_PRODUCTS_SQL = """
WITH means AS (SELECT CAST(trunc(avg(terjual)) AS BIGINT) AS t, CAST(avg(rating) AS FLOAT) AS r FROM produk),
filled AS (
  SELECT id_produk, nama_produk, kategori, harga, coalesce(rating, (SELECT r FROM means)) AS rating,
         coalesce(terjual, (SELECT t FROM means)) AS terjual, tgl_rilis, status_stok FROM produk),
d AS (SELECT DISTINCT * FROM filled),
c AS (SELECT id_produk, nama_produk, kategori, harga, abs(rating) AS rating, terjual, tgl_rilis,
             lower(status_stok) AS status_stok FROM d),
s AS (SELECT stddev_samp(harga) AS sh, stddev_samp(CAST(rating AS DOUBLE)) AS sr, stddev_samp(terjual) AS st FROM c),
ki AS (SELECT kategori AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, kategori) - 1 AS DOUBLE) AS i,
              count(*) OVER () AS k FROM c WHERE kategori IS NOT NULL GROUP BY kategori),
si AS (SELECT status_stok AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, status_stok) - 1 AS DOUBLE) AS i,
              count(*) OVER () AS k FROM c WHERE status_stok IS NOT NULL GROUP BY status_stok)
SELECT c.id_produk, c.nama_produk, c.kategori, c.harga, c.rating, c.terjual, c.status_stok,
       CAST(month(try_strptime(c.tgl_rilis, '%Y-%m-%d')) AS INTEGER) AS bulan_rilis,
       CASE WHEN sh IS NULL OR sh = 0 THEN 0.0 ELSE harga / sh END AS harga_s,
       CASE WHEN sr IS NULL OR sr = 0 THEN 0.0 ELSE CAST(rating AS DOUBLE) / sr END AS rating_s,
       CASE WHEN st IS NULL OR st = 0 THEN 0.0 ELSE terjual / st END AS terjual_s,
       ki.i AS kategori_index, si.i AS status_index,
       CASE WHEN ki.i IS NULL THEN NULL ELSE
         list_transform(range(CAST(ki.k - 1 AS BIGINT)), lambda x: CASE WHEN x = ki.i THEN 1.0 ELSE 0.0 END) END AS kategori_ohe,
       CASE WHEN si.i IS NULL THEN NULL ELSE
         list_transform(range(CAST(si.k - 1 AS BIGINT)), lambda x: CASE WHEN x = si.i THEN 1.0 ELSE 0.0 END) END AS status_ohe
FROM c CROSS JOIN s LEFT JOIN ki ON c.kategori = ki.v LEFT JOIN si ON c.status_stok = si.v
"""
