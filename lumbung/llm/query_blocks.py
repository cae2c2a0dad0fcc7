"""A set of query texts in blocks of bounded size.

Every block is compared with all documents, so a task holds one block at a
time, however many query texts there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.session import store


def query_blocks(items: DataFrame, id_column: str, text_column: str, size: int) -> Iterator[pa.Table]:
    """Ids and texts (null as empty) in blocks of about ``size`` bytes; one block at least.

    Rows are dealt out at random, so that blocks are of about equal size; a
    single longer text makes a block longer.
    """
    text = F.coalesce(text_column, F.lit(""))
    items = items.select(F.col(id_column).alias("id"), text.alias("text"))
    total = items.agg(F.sum(F.octet_length("text")).alias("size")).first().size or 0
    count = -(-total // size) or 1
    if count > 1:
        items = store(items.withColumn("block", F.floor(F.rand(1) * count)), "query-texts")
    for block in range(count):
        yield (items.where(F.col("block") == block) if count > 1 else items).select("id", "text").toArrow()
