"""Physical plans: work stays on the JVM, filters and column pruning reach the scan."""

from __future__ import annotations

import pytest

from lumbung.plans import customers, gems, products, sales, text


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_reaches_the_scan(spark, sf001):
    p = plan(sales.transaction_decode(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,store-transactions)]" in p
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in p


def test_summaries_read_only_their_columns(spark, sf001):
    p = plan(gems.gem_describe(spark, sf001))
    assert "ReadSchema: struct<carat:double,depth:double,price:bigint>" in p


def test_aggregations_are_partial_before_the_shuffle(spark, sf001):
    p = plan(text.word_count_mapreduce(spark, sf001))
    assert "partial_count" in p or "HashAggregate(keys=[word" in p
    assert p.count("Exchange") == 1


@pytest.mark.parametrize(
    "query,categories",
    [(customers.customer_features, ["jenis_kelamin", "kota"]), (products.prepare_products, ["kategori", "status_stok"])],
    ids=["customers", "products"],
)
def test_rows_are_not_shuffled_by_category(spark, sf001, query, categories):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    try:
        p = plan(query(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
    assert not any(f"hashpartitioning({name}" in p for name in categories)
