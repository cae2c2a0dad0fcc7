"""From raw documents to token ids: filter, clean, de-duplicate, mix, encode.

Each stage maps documents to documents; :func:`run` writes every stage's
result to the shared folder and reads it back for the next one, so a lost
executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.llm import byte_bpe, line_dedup, mixing, quality, set_join
from lumbung.session import fresh_dir, store
from lumbung.sources.tables import read_table


#: The first stage writes a key for every row, as ids may be null or repeat; the mix, the last to join on it, drops it.
ROW = "_row"


def with_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a stored unique key for every row."""
    return docs if ROW in docs.columns else store(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def by_id() -> Column:
    """Orders rows by their ids, those without one last, and tells equal ids apart."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW)


def set_apart(docs: DataFrame, *names: str) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with other names for the columns that a stage's own ones would replace, and how to name them back."""
    back = {f"_own_{name}": name for name in names}
    return docs.withColumnsRenamed({name: own for own, name in back.items()}), back


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    rows, back = set_apart(docs, "quality", "good")
    good = quality.score_quality(rows).where("good").withColumn(ROW, F.monotonically_increasing_id())
    return good.select(*rows.columns, ROW).withColumnsRenamed(back)


def cut_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut repeated passages out of the texts; a document made of nothing else goes."""
    rows, back = set_apart(with_rows(docs).withColumn("_order", by_id()), "removed_chunks")
    cleaned = line_dedup.drop_repeated_passages(rows, "_order")
    has_words = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    kept = cleaned.where((F.col("removed_chunks") == 0) | has_words)
    return kept.select(*rows.columns).withColumnsRenamed(back).select(*docs.columns)


def keep_one_of_alike(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    rows = with_rows(docs)
    groups = set_join.similar_documents(rows, id_column=ROW).select(ROW, "component_id")
    first = rows.select(ROW, "doc_id").join(groups, ROW).groupBy("component_id").agg(F.min(by_id()).alias("_first"))
    return rows.join(first.select(f"_first.{ROW}"), ROW).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources have the weights 3, 1, 2."""
    rows = with_rows(docs)
    chosen = mixing.mix_sources(rows, weights=(3, 1, 2), share=1.0, seed=42, id_column=ROW).where("repeats > 0")
    copies = chosen.select(ROW, F.explode(F.sequence(F.lit(1), F.col("repeats"))).alias("_copy"))
    return rows.join(copies, ROW).select(*docs.drop(ROW).columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add every document's packed token ids."""
    return byte_bpe.encode_texts(docs, byte_bpe.Vocabulary.load(spark))


STAGES = [
    ("quality", keep_good),
    ("passages", cut_passages),
    ("near duplicates", keep_one_of_alike),
    ("mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = f"{fresh_dir(spark, 'corpus')}/{name.replace(' ', '_')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
