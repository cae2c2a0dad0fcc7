"""Customer records: cleaning pipeline, summaries and features.

The cleaning order matters and is fixed: the age mean is taken over the raw
rows (outliers and repeats included) before anything is repaired, then
reviews are filled, exact repeats removed, the one city alias recoded,
salaries made non-negative and impossible ages dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.operators.aggregate import group_count_avg, group_extremes
from lumbung.operators.cleaning import (
    dedup_keep_lowest,
    drop_duplicates,
    fill_constant,
    impute_mean,
    null_profile,
    recode_values,
    repair_sign,
)
from lumbung.operators.columns import date_parts, multiply_columns
from lumbung.operators.features import (
    bucket_index,
    index_and_one_hot,
    label_codes,
    scale,
    text_tfidf_array,
)
from lumbung.functions.text import ml_tokens, trim_whitespace
from lumbung.session import store
from lumbung.sources.tables import read_table

TABLE = "pelanggan"
COLUMNS = ["id_pelanggan", "nama", "usia", "gaji", "jenis_kelamin", "tgl_registrasi", "kota", "ulasan"]

# Text given to a customer who left no review ("no review" in Indonesian).
NO_REVIEW = "Tidak ada ulasan"
# The one city alias the cleaning step recodes.
CITY_ALIASES = {"JKT": "Jakarta"}
# Short city names in lower case and the names they stand for.
CITY_NAMES = {"jkt": "Jakarta", "bdg": "Bandung", "sby": "Surabaya"}
# Ages above this are impossible and dropped.
MAX_AGE = 100
# Age bins: [0, 20), [20, 40), [40, inf).
AGE_SPLITS = [0.0, 20.0, 40.0, float("inf")]
# Salary bins in rupiah and their labels: low, middle, high.
SALARY_SPLITS = [float("-inf"), 7_000_000.0, 15_000_000.0, float("inf")]
SALARY_LABELS = ["Rendah", "Menengah", "Tinggi"]


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE).select(*COLUMNS)


def fill_customers(raw: DataFrame) -> DataFrame:
    """Steps 1-2: null age becomes the truncated raw mean; null review gets a text."""
    return fill_constant(impute_mean(raw, ["usia"]), {"ulasan": NO_REVIEW})


def repair_customers(deduplicated: DataFrame) -> DataFrame:
    """Steps 4-6: recode the city alias, repair salary signs, drop impossible ages."""
    recoded = recode_values(deduplicated, "kota", CITY_ALIASES)
    return repair_sign(recoded, ["gaji"]).where(F.col("usia") <= MAX_AGE)


def clean_customer_rows(raw: DataFrame) -> DataFrame:
    """The whole cleaning pipeline over a customer DataFrame."""
    return repair_customers(drop_duplicates(fill_customers(raw)))


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned customer rows with the eight input columns."""
    return clean_customer_rows(read_customers(spark, data_dir))


def customer_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every customer column, in one pass."""
    return null_profile(read_customers(spark, data_dir))


def cleaning_row_counts(raw: DataFrame) -> DataFrame:
    """Row counts at the stages input, filled, deduplicated and cleaned.

    One grouped aggregate over all columns yields every count at once: the
    sum of group sizes is the input count, the number of groups the count
    after de-duplication, and the groups with an age that survives the
    filter the final count (recoding and sign repair do not change counts).
    """
    groups = fill_customers(raw).groupBy(*COLUMNS).agg(F.count("*").alias("n"))
    totals = groups.agg(
        F.sum("n").alias("input"),
        F.count("*").alias("deduplicated"),
        F.count_if(F.col("usia") <= MAX_AGE).alias("cleaned"),
    )
    stages = [("input", "input"), ("filled", "input"), ("deduplicated", "deduplicated"), ("cleaned", "cleaned")]
    return totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("stage"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("rows"))
                    for name, c in stages
                ]
            )
        )
    )


def customer_cleaning_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning_row_counts(read_customers(spark, data_dir))


def customer_dedup_by_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers registered twice under different ids collapse to the lowest id."""
    return dedup_keep_lowest(read_customers(spark, data_dir), "id_pelanggan")


def customer_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and mean salary per city after cleaning."""
    cleaned = clean_customers(spark, data_dir)
    return group_count_avg(cleaned, ["kota"], "id_pelanggan", "gaji", "jumlah_pelanggan", "rata_rata_gaji")


def customer_gender_city_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest salary and lowest age per gender and city after cleaning."""
    cleaned = clean_customers(spark, data_dir)
    return group_extremes(cleaned, ["jenis_kelamin", "kota"], "gaji", "usia", "gaji_maksimum", "usia_minimum")


def customer_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized and min-max normalized age and salary of complete cleaned rows."""
    rows = clean_customers(spark, data_dir).where(F.col("usia").isNotNull() & F.col("gaji").isNotNull())
    scaled = scale(rows, ["usia", "gaji"], standard="_std", min_max="_norm")
    return scaled.select("id_pelanggan", "usia_std", "gaji_std", "usia_norm", "gaji_norm")


def customer_age_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned ages binned at 0, 20, 40 and infinity; negative ages have no bin."""
    cleaned = clean_customers(spark, data_dir)
    return cleaned.select(
        "id_pelanggan", "usia", bucket_index(F.col("usia"), AGE_SPLITS).alias("kelompok_usia")
    )


def customer_salary_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned salaries binned at 7 and 15 million and labelled low, middle, high."""
    cleaned = clean_customers(spark, data_dir)
    index = bucket_index(F.col("gaji"), SALARY_SPLITS)
    return cleaned.select(
        "id_pelanggan",
        "gaji",
        index.alias("level_gaji_index"),
        label_codes(index, SALARY_LABELS).alias("level_gaji"),
    )


def customer_age_salary_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age times salary as an exact 64-bit integer for each cleaned customer."""
    cleaned = clean_customers(spark, data_dir)
    return cleaned.select(
        "id_pelanggan",
        "usia",
        "gaji",
        multiply_columns(F.col("usia"), F.col("gaji")).alias("usia_x_gaji"),
    )


def customer_feature_table(cleaned: DataFrame) -> DataFrame:
    """Registration date parts, gender and city encodings and review TF-IDF."""
    parts = date_parts(F.try_to_date(F.col("tgl_registrasi"), "yyyy-MM-dd"))
    feats = cleaned.withColumns(
        {"tahun_reg": parts["year"], "bulan_reg": parts["month"], "hari_dalam_minggu": parts["weekday"]}
    )
    feats = index_and_one_hot(feats, "jenis_kelamin", "jk_index", "jk_ohe")
    feats = index_and_one_hot(feats, "kota", "kota_index", "kota_ohe")
    feats = text_tfidf_array(feats, "ulasan", "tfidf")
    return feats.select(
        "id_pelanggan",
        "tahun_reg",
        "bulan_reg",
        "hari_dalam_minggu",
        "jk_index",
        "kota_index",
        "jk_ohe",
        "kota_ohe",
        "tfidf",
    )


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_feature_table(store(clean_customers(spark, data_dir), "customers"))


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased review tokens of every raw customer row."""
    raw = read_customers(spark, data_dir)
    return raw.select("id_pelanggan", ml_tokens(F.col("ulasan")).alias("tokens"))


def run_clean_customers(spark: SparkSession, data_dir: str, output_dir: str) -> dict:
    """Job: report null counts and row counts, then write the cleaned table.

    Writes ``null_profile``, ``row_counts`` and ``cleaned`` Parquet tables
    under ``output_dir`` and returns the two reports as Python values.
    """
    raw = read_customers(spark, data_dir)
    out = output_dir.rstrip("/")
    nulls = null_profile(raw)
    counts = cleaning_row_counts(raw)
    nulls.write.mode("errorifexists").parquet(f"{out}/null_profile")
    counts.write.mode("errorifexists").parquet(f"{out}/row_counts")
    clean_customer_rows(raw).write.mode("errorifexists").parquet(f"{out}/cleaned")
    report_nulls = spark.read.parquet(f"{out}/null_profile").first().asDict()
    report_counts = {r.stage: r.rows for r in spark.read.parquet(f"{out}/row_counts").collect()}
    return {"null_counts": report_nulls, "row_counts": report_counts}


def run_customer_features(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Job: clean the customers and write the feature table."""
    customer_features(spark, data_dir).write.mode("errorifexists").parquet(output_dir)


def city_name(city: Column) -> Column:
    """One name for all spellings of a city: outer white space and case do not count, aliases are resolved."""
    plain = F.lower(trim_whitespace(city))
    known = F.create_map(*[F.lit(text) for pair in CITY_NAMES.items() for text in pair])
    return F.when(plain != "", F.coalesce(known[plain], F.initcap(plain)))


def customer_city_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of cleaned customers per city, under one name per city."""
    cleaned = clean_customers(spark, data_dir)
    return cleaned.groupBy(city_name(F.col("kota")).alias("kota")).agg(F.count("*").alias("jumlah_pelanggan"))


# Reference SQL (DuckDB dialect) stating what the customer queries return.
# Tests run each over the same tables and compare results as multisets.
CLEANED_CUSTOMERS_CTE = """
WITH age_mean AS (SELECT CAST(trunc(avg(usia)) AS INTEGER) AS m FROM pelanggan),
filled AS (
  SELECT id_pelanggan, nama, coalesce(usia, (SELECT m FROM age_mean)) AS usia, gaji,
         jenis_kelamin, tgl_registrasi, kota, coalesce(ulasan, 'Tidak ada ulasan') AS ulasan
  FROM pelanggan),
deduplicated AS (SELECT DISTINCT * FROM filled),
cleaned AS (
  SELECT id_pelanggan, nama, usia, abs(gaji) AS gaji, jenis_kelamin, tgl_registrasi,
         CASE WHEN kota = 'JKT' THEN 'Jakarta' ELSE kota END AS kota, ulasan
  FROM deduplicated WHERE usia <= 100)
"""

CLEANED_CUSTOMERS_SQL = CLEANED_CUSTOMERS_CTE + "SELECT * FROM cleaned"

CUSTOMER_NULL_COUNTS_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in COLUMNS
) + " FROM pelanggan"

CLEANING_STAGE_COUNTS_SQL = CLEANED_CUSTOMERS_CTE + """
SELECT 'input' AS stage, count(*) AS rows FROM pelanggan
UNION ALL SELECT 'filled', count(*) FROM filled
UNION ALL SELECT 'deduplicated', count(*) FROM deduplicated
UNION ALL SELECT 'cleaned', count(*) FROM cleaned
"""

LOWEST_ID_PER_IDENTITY_SQL = """
SELECT min(id_pelanggan) AS id_pelanggan, nama, usia, gaji, jenis_kelamin, tgl_registrasi, kota, ulasan
FROM pelanggan GROUP BY nama, usia, gaji, jenis_kelamin, tgl_registrasi, kota, ulasan
"""

CITY_COUNT_AND_MEAN_SALARY_SQL = CLEANED_CUSTOMERS_CTE + """
SELECT kota, count(id_pelanggan) AS jumlah_pelanggan, avg(gaji) AS rata_rata_gaji
FROM cleaned GROUP BY kota
"""

GENDER_CITY_EXTREMES_SQL = CLEANED_CUSTOMERS_CTE + """
SELECT jenis_kelamin, kota, max(gaji) AS gaji_maksimum, min(usia) AS usia_minimum
FROM cleaned GROUP BY jenis_kelamin, kota
"""

AGE_SALARY_SCALING_SQL = CLEANED_CUSTOMERS_CTE + """
, r AS (SELECT * FROM cleaned WHERE usia IS NOT NULL AND gaji IS NOT NULL),
s AS (SELECT avg(usia) AS mu, stddev_samp(usia) AS su, min(usia) AS lu, max(usia) AS hu,
             avg(gaji) AS mg, stddev_samp(gaji) AS sg, min(gaji) AS lg, max(gaji) AS hg FROM r)
SELECT id_pelanggan,
  CASE WHEN su IS NULL OR su = 0 THEN 0.0 ELSE (usia - mu) / su END AS usia_std,
  CASE WHEN sg IS NULL OR sg = 0 THEN 0.0 ELSE (gaji - mg) / sg END AS gaji_std,
  CASE WHEN hu = lu THEN 0.5 ELSE (usia - lu) / (hu - lu) END AS usia_norm,
  CASE WHEN hg = lg THEN 0.5 ELSE (gaji - lg) / (hg - lg) END AS gaji_norm
FROM r, s
"""

AGE_BINS_SQL = CLEANED_CUSTOMERS_CTE + """
SELECT id_pelanggan, usia,
  CASE WHEN usia < 0 OR usia IS NULL THEN NULL WHEN usia < 20 THEN 0.0
       WHEN usia < 40 THEN 1.0 ELSE 2.0 END AS kelompok_usia
FROM cleaned
"""

SALARY_LEVELS_SQL = CLEANED_CUSTOMERS_CTE + """
SELECT id_pelanggan, gaji,
  CASE WHEN gaji IS NULL THEN NULL WHEN gaji < 7000000 THEN 0.0
       WHEN gaji < 15000000 THEN 1.0 ELSE 2.0 END AS level_gaji_index,
  CASE WHEN gaji IS NULL THEN NULL WHEN gaji < 7000000 THEN 'Rendah'
       WHEN gaji < 15000000 THEN 'Menengah' ELSE 'Tinggi' END AS level_gaji
FROM cleaned
"""

AGE_TIMES_SALARY_SQL = CLEANED_CUSTOMERS_CTE + """
SELECT id_pelanggan, usia, gaji, CAST(usia AS BIGINT) * gaji AS usia_x_gaji FROM cleaned
"""

CUSTOMERS_PER_CITY_NAME_SQL = r"""
WITH c AS (SELECT lower(regexp_replace(kota, '^[\x09-\x0D\x{85}\pZ]+|[\x09-\x0D\x{85}\pZ]+$', '', 'g')) AS k
           FROM (""" + CLEANED_CUSTOMERS_SQL + """))
SELECT CASE k WHEN '' THEN NULL WHEN 'jkt' THEN 'Jakarta' WHEN 'bdg' THEN 'Bandung' WHEN 'sby' THEN 'Surabaya'
       ELSE array_to_string(list_transform(string_split(k, ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS kota,
       count(*) AS jumlah_pelanggan
FROM c GROUP BY 1
"""
