"""JSON document collections: parsing with one merged schema, field profiles, appends,
clustered storage and keyed lookups.

A document is a body that is a well-formed JSON object.  Parsing uses a
declared nested schema: absent or null fields and objects give null, extra
fields are ignored, text is kept exactly.  Stored collections are Parquet,
range-partitioned and sorted by their key so that equality lookups skip
row groups through the pushed-down filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.functions.json_objects import is_json_object
from lumbung.session import materialize

# Levels of nesting expanded in one plan; deeper documents continue from a stored step.
LEVELS_AT_ONCE = 12

def parse_documents(df: DataFrame, schema: str, body_col: str = "body") -> DataFrame:
    """Parse the JSON-object bodies of ``df`` with ``schema``; other bodies give no row."""
    docs = df.where(is_json_object(F.col(body_col)))
    return docs.select(F.from_json(F.col(body_col), schema).alias("doc")).select("doc.*")


def read_documents(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read JSON-lines document files; fields vary per document.

    With ``schema`` the documents are parsed with it; without, Spark infers
    one merged schema in a distributed pass (absent fields become null).
    """
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def rejected_bodies(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Bodies that are not documents, set aside for inspection."""
    return df.where(~is_json_object(F.col(body_col)) | F.col(body_col).isNull())


def field_profile(df: DataFrame, body_col: str = "body") -> DataFrame:
    """For each dotted field path, the number of documents holding a non-null value there.

    Bodies are parsed once into VARIANT values.  One aggregate pass finds
    the deepest nesting of any single document; each round then expands the
    object-valued rows into their members (one generator per level inside a
    single stage), and a grouped count over the paths finishes the job.
    Objects count at their own path as well as through their members.
    """
    value = F.try_parse_json(F.col(body_col))
    docs = df.where(is_json_object(F.col(body_col))).select(value.alias("value")).where(
        F.col("value").isNotNull() & F.schema_of_variant("value").startswith("OBJECT")
    )
    depth = docs.agg(F.max(_nesting_depth(F.schema_of_variant("value")))).first()[0] or 0
    rows = docs.select(F.lit("").alias("field"), "value", F.lit(False).alias("done"))
    for level in range(depth):
        if level % LEVELS_AT_ONCE == LEVELS_AT_ONCE - 1:
            rows = materialize(rows)
        members = F.try_variant_get(F.col("value"), "$", "map<string,variant>")
        children = F.transform(
            F.coalesce(F.map_entries(members), F.array().cast("array<struct<key:string,value:variant>>")),
            lambda e: F.struct(
                F.when(F.col("field") == "", e["key"]).otherwise(F.concat_ws(".", F.col("field"), e["key"])).alias(
                    "field"
                ),
                e["value"].alias("value"),
                F.lit(False).alias("done"),
            ),
        )
        me = F.struct(F.col("field"), F.col("value"), F.lit(True).alias("done"))
        rows = rows.select(
            F.inline(F.when(F.col("done"), F.array(me)).otherwise(F.concat(F.array(me), children)))
        )
    present = rows.where((F.col("field") != "") & ~F.is_variant_null("value"))
    return present.groupBy("field").agg(F.count("*").alias("documents"))


def _nesting_depth(schema: Column) -> Column:
    """Deepest bracket nesting in a value's schema: an upper bound on its object depth."""
    brackets = F.regexp_replace(F.regexp_replace(schema, "`[^`]*`", ""), "[^<>]", "")
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))

    def step(depth: Column, bracket: Column) -> Column:
        now = depth["now"] + F.when(bracket == "<", 1).when(bracket == ">", -1).otherwise(0)
        return F.struct(now.alias("now"), F.greatest(depth["most"], now).alias("most"))

    return F.aggregate(F.split(brackets, ""), start, step, lambda depth: depth["most"])


def write_clustered(df: DataFrame, path: str, key: str, partitions: int | None = None) -> None:
    """Store ``df`` range-partitioned and sorted by ``key`` (fails if ``path`` exists).

    Files then hold disjoint, sorted key ranges, so a lookup by key reads
    only the row groups whose statistics admit the value.
    """
    ranged = df.repartitionByRange(partitions, key) if partitions else df.repartitionByRange(key)
    ranged.sortWithinPartitions(key).write.mode("errorifexists").parquet(path)


def append_documents(df: DataFrame, path: str) -> None:
    """Create the collection when absent, otherwise add new files beside the stored ones."""
    df.write.mode("append").parquet(path)


def read_collection(spark: SparkSession, path: str) -> DataFrame:
    """Read a collection whose batches may carry different fields (schemas are merged)."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def lookup_by_key(df: DataFrame, **equals: object) -> DataFrame:
    """Rows whose columns equal the given values; on a stored table the filter reaches the scan."""
    cond = F.lit(True)
    for col, value in equals.items():
        cond = cond & (F.col(col) == F.lit(value))
    return df.where(cond)
