"""Named jobs over the training-data tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.llm import (
    byte_bpe, decontamination, exact_dedup, language_model, line_dedup, mixing, quality, ranked_search, set_join, sharding, vector_dedup,
)
from lumbung.sources.tables import read_table


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sharding.shard_rows(docs, ["doc_id"], 24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    vocabulary = byte_bpe.Vocabulary.load(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = byte_bpe.encode_texts(docs, vocabulary).drop("text")
    return byte_bpe.decode_tokens(coded, vocabulary).select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix of all sources by the weights 3, 1, 2, half as large again as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, weights=(3, 1, 2), share=1.5, seed=42).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that repeat elsewhere."""
    return line_dedup.drop_repeated_passages(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of good text for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.score_quality(docs).select("doc_id", "quality", "good")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents")).withColumnRenamed("digest", "text_sha256")


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal embeddings."""
    return vector_dedup.similar_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.95)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return set_join.similar_documents(read_table(spark, data_dir, "documents"), percent=85, width=4)


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = language_model.held_out(F.col("doc_id"))
    model = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_table(spark, data_dir, "benchmark"), window=10)
    items = F.array_sort(F.transform(F.array_distinct("passages.item"), lambda item: item.cast("string")))
    hit = decontamination.covered_words()
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that fit each benchmark item best."""
    docs, items = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return ranked_search.rank_documents(docs, items, limit=50)
