"""Property tests over generated small inputs (all rows are made up by Hypothesis)."""

from __future__ import annotations

import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lumbung.functions.sales import SALE_FIELDS, decode_sales
from lumbung.operators import stats
from lumbung.operators.cleaning import dedup_keep_lowest, drop_duplicates
from lumbung.operators.keyed import latest_by_key

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

small_text = st.one_of(st.none(), st.sampled_from(["a", "b", "A", " a", ""]))
rows = st.lists(st.tuples(st.integers(1, 6), small_text, st.one_of(st.none(), st.integers(-3, 3))), max_size=30)


@SETTINGS
@given(rows)
def test_dedup_is_idempotent(spark, data):
    df = spark.createDataFrame(data, "id int, name string, v int")
    once = drop_duplicates(df)
    assert sorted(map(tuple, drop_duplicates(once).collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
    lowest = dedup_keep_lowest(df, "id")
    again = dedup_keep_lowest(lowest, "id")
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, lowest.collect()), key=repr)


@SETTINGS
@given(rows)
def test_latest_by_key_ignores_order_and_split(spark, data):
    df = spark.createDataFrame(data, "id int, name string, v int")
    a = latest_by_key(df, ["id"], ["v", "name"]).collect()
    b = latest_by_key(df.repartition(5).union(df.limit(0)), ["id"], ["v", "name"]).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    assert len(a) == len({r[0] for r in data})


values = st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float)), min_size=0, max_size=60)


@SETTINGS
@given(values, st.integers(1, 7))
def test_histogram_counts_sum_to_non_null_count(spark, data, bins):
    df = spark.createDataFrame([(v,) for v in data], "v double")
    rows = stats.histogram(spark, df, "v", bins).collect()
    present = [v for v in data if v is not None]
    assert sum(r.rows for r in rows) == len(present)
    if present and min(present) < max(present):
        assert len(rows) == bins


@SETTINGS
@given(values.filter(lambda d: any(v is not None for v in d)), st.integers(2, 9))
def test_exact_statistics_survive_repartitioning(spark, data, parts):
    df = spark.createDataFrame([(v,) for v in data], "v double")
    present = sorted(v for v in data if v is not None)
    ranks = sorted({1, len(present), math.ceil(len(present) / 2)})
    want = {r: present[r - 1] for r in ranks}
    assert stats.order_statistics(df, "v", ranks) == want
    assert stats.order_statistics(df.repartition(parts), "v", ranks) == want


sales = st.lists(
    st.fixed_dictionaries(
        {
            "transaction_id": st.one_of(st.none(), st.integers(0, 2**31 - 1)),
            "product": st.one_of(st.none(), st.text(max_size=8)),
            "price": st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
            "quantity": st.one_of(st.none(), st.integers(-5, 5)),
            "timestamp": st.one_of(st.none(), st.just("2024-03-01 07:00:21")),
        }
    ),
    max_size=20,
)


@SETTINGS
@given(sales)
def test_encode_then_decode_is_identity(spark, data):
    messages = spark.createDataFrame([(bytearray(json.dumps(d).encode("utf-8")),) for d in data], "value binary")
    decoded = decode_sales(messages, keep=[])
    from lumbung.functions.sales import encode_sale

    again = decode_sales(decoded.select(encode_sale().alias("value")), keep=[])
    want = sorted((tuple(d[f] for f in SALE_FIELDS) for d in data), key=repr)
    assert sorted(map(tuple, again.collect()), key=repr) == want
    assert again.where(F.col("product").isNull()).count() == sum(1 for d in data if d["product"] is None)


csv_text = st.text(alphabet=st.sampled_from(list('ab ,"\n\r')), max_size=12)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 99), csv_text), max_size=12), st.sampled_from(["\n", "\r\n"]),
       st.booleans())
def test_csv_record_count_matches_written_records(spark, records, line_end, final_break):
    import csv
    import io

    from lumbung.sources.files import file_manifest

    buf = io.StringIO(newline="")
    writer = csv.writer(buf, lineterminator=line_end, quoting=csv.QUOTE_MINIMAL)
    writer.writerow(["id", "text"])
    writer.writerows(records)
    content = buf.getvalue()
    if not final_break and content.endswith(line_end):
        content = content[: -len(line_end)]
    files = spark.createDataFrame([("/x/dataset/g.csv", bytearray(content.encode("utf-8")))], "path string, content binary")
    assert file_manifest(files).first().records == len(records)


count_text = st.sampled_from(["1", " 2 ", "+3", "-1", "x", "", "1.5", "NaN", "\t4", "007"])
pair_lines = st.lists(
    st.one_of(
        st.tuples(st.sampled_from(["a", "b", "A", "", "a b"]), count_text).map(lambda t: f"{t[0]}\t{t[1]}"),
        st.sampled_from(["a", "lonely", ""]),
    ),
    max_size=25,
)


@SETTINGS
@given(pair_lines)
def test_reduce_counts_matches_python(spark, lines):
    import re

    from lumbung.plans.text import reduce_counts

    sums, bad = {}, set()
    for line in lines:
        if "\t" not in line:
            bad.add(line)
            continue
        key, rest = line.split("\t", 1)
        m = re.fullmatch(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+)[ \t\n\x0b\f\r]*", rest)
        if m is None:
            bad.add(key)
        else:
            sums[key] = sums.get(key, 0) + int(m.group(1))
    want = {k: v for k, v in sums.items() if k not in bad}
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert {r.word: r["count"] for r in reduce_counts(df).collect()} == want


JAVA_WHITE_SPACE = "[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
token_text = st.text(
    alphabet=st.sampled_from(list("aZ \u0130\u03a3\u03c2\u00df\u01c5.,") + [" ", "\t", "\n", "\r", "\x0b", "\x0c", "\xa0", "\u3000"]),
    max_size=16,
)


@SETTINGS
@given(st.lists(token_text, min_size=1, max_size=10))
def test_tokenizers_match_python(spark, texts):
    import re

    from lumbung.functions.text import ml_tokens, space_tokens, whitespace_words
    from test_text import java_split_tokens

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(
        whitespace_words(F.lower("t")).alias("w"), space_tokens(F.col("t")).alias("s"), ml_tokens(F.col("t")).alias("m")
    ).collect()
    for t, row in zip(texts, got):
        assert row.w == [w for w in re.split(JAVA_WHITE_SPACE, t.lower()) if w]
        assert row.s == t.split(" ")
        assert row.m == java_split_tokens(t)
