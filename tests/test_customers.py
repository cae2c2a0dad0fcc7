"""Customer cleaning on a ten-row example with planted defects, with values worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from lumbung.plans import customers

SCHEMA = (
    "id_pelanggan BIGINT, nama STRING, usia INT, gaji BIGINT, jenis_kelamin STRING, "
    "tgl_registrasi STRING, kota STRING, ulasan STRING"
)
# Made-up customers: row 6 repeats row 1 under a new id, row 2 has no age,
# row 4 uses the JKT alias, row 7 has no review, row 8 a negative salary and
# row 10 an impossible age.
ROWS = [
    (1, "Budi Susanto", 25, 5500000, "L", "2022-01-15", "Jakarta", "Transaksi berhasil, barang bagus"),
    (2, "Ani Lestari", None, 8000000, "P", "2022-02-20", "Bandung", "Pengiriman cepat dan barang sesuai"),
    (3, "Candra Wijaya", 35, 12000000, "L", "2022-01-18", "Surabaya", "Sangat puas dengan pelayanannya"),
    (4, "Dewi Anggraini", 22, 4800000, "P", "2022-03-10", "JKT", "Barang diterima dalam kondisi baik"),
    (5, "Eka Prasetyo", 45, 15000000, "L", "2022-04-01", "Jakarta", "Transaksi gagal, mohon diperiksa"),
    (6, "Budi Susanto", 25, 5500000, "L", "2022-01-15", "Jakarta", "Transaksi berhasil, barang bagus"),
    (7, "Fina Rahmawati", 29, 9500000, "P", "2022-05-12", "Bandung", None),
    (8, "Galih Nugroho", 31, -7500000, "L", "2022-06-25", "Surabaya", "Barang oke"),
    (9, "Hesti Wulandari", 55, 25000000, "P", "2022-07-30", "Jakarta", "Pelayanan ramah dan cepat"),
    (10, "Indra Maulana", 150, 6200000, "L", "2022-08-05", "Medan", "Produk original"),
]


def raw(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_age_fill_uses_raw_mean_truncated(spark):
    filled = customers.fill_customers(raw(spark))
    row = filled.where("id_pelanggan = 2").first()
    assert row.usia == 46  # trunc(417 / 9): the outlier 150 lifts the mean
    assert filled.where("id_pelanggan = 7").first().ulasan == customers.NO_REVIEW


def test_cleaning_keeps_nine_rows(spark):
    cleaned = customers.clean_customer_rows(raw(spark))
    ids = sorted(r.id_pelanggan for r in cleaned.collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7, 8, 9]
    assert cleaned.where("kota = 'JKT'").count() == 0
    assert cleaned.where("gaji < 0").count() == 0


def test_row_counts(spark):
    counts = {r.stage: r.rows for r in customers.cleaning_row_counts(raw(spark)).collect()}
    assert counts == {"input": 10, "filled": 10, "deduplicated": 10, "cleaned": 9}


def test_city_summary(spark):
    cleaned = customers.clean_customer_rows(raw(spark))
    got = {
        r.kota: (r.jumlah_pelanggan, r.rata_rata_gaji)
        for r in cleaned.groupBy("kota").agg(F.count("id_pelanggan").alias("jumlah_pelanggan"),
                                             F.avg("gaji").alias("rata_rata_gaji")).collect()
    }
    assert got == {"Jakarta": (5, 11160000.0), "Bandung": (2, 8750000.0), "Surabaya": (2, 9750000.0)}


def test_dedup_by_identity_keeps_lowest_id(spark):
    from lumbung.operators.cleaning import dedup_keep_lowest

    ids = sorted(r.id_pelanggan for r in dedup_keep_lowest(raw(spark), "id_pelanggan").collect())
    assert ids == [1, 2, 3, 4, 5, 7, 8, 9, 10]
    twice = dedup_keep_lowest(dedup_keep_lowest(raw(spark), "id_pelanggan"), "id_pelanggan")
    assert sorted(r.id_pelanggan for r in twice.collect()) == ids


def test_features_encode_gender_and_city(spark):
    feats = customers.customer_feature_table(customers.clean_customer_rows(raw(spark)))
    rows = {r.id_pelanggan: r for r in feats.collect()}
    assert rows[1].jk_index == 0.0 and rows[2].jk_index == 1.0  # L is more frequent
    assert rows[1].kota_index == 0.0  # Jakarta first; Bandung and Surabaya tie, B < S
    assert rows[2].kota_index == 1.0 and rows[3].kota_index == 2.0
    assert rows[1].jk_ohe == [1.0] and rows[2].jk_ohe == [0.0]
    assert rows[3].kota_ohe == [0.0, 0.0]
    assert rows[1].hari_dalam_minggu == 7  # 2022-01-15 was a Saturday
    assert len(rows[1].tfidf) == 20


def test_all_null_age_drops_every_row(spark):
    rows = [(i, "x", None, 1, "L", "2022-01-01", "A", "r") for i in range(3)]
    cleaned = customers.clean_customer_rows(spark.createDataFrame(rows, SCHEMA))
    assert cleaned.count() == 0


def test_feature_table_matches_python_on_odd_rows(spark, odd):
    import datetime
    import math
    from collections import Counter

    from compare import duck_tables
    from test_text import java_split_tokens, murmur3_32

    cleaned = duck_tables(odd, customers.CLEANED_CUSTOMERS_SQL)
    cols = customers.COLUMNS
    rows = [dict(zip(cols, r)) for r in cleaned]

    def index_of(col):
        counts = Counter(r[col] for r in rows if r[col] is not None)
        order = sorted(counts, key=lambda v: (-counts[v], v.encode("utf-8")))
        return {v: float(i) for i, v in enumerate(order)}, len(order)

    jk, k_jk = index_of("jenis_kelamin")
    kota, k_kota = index_of("kota")

    def ohe(idx, k):
        return None if idx is None else [1.0 if i == idx else 0.0 for i in range(k - 1)]

    tfs = {r["id_pelanggan"]: Counter(murmur3_32(t.encode("utf-8")) % 20 for t in java_split_tokens(r["ulasan"]))
           for r in rows}
    n = len(rows)
    df = Counter(b for tf in tfs.values() for b in tf)
    got = {r.id_pelanggan: r for r in customers.customer_features(spark, odd).collect()}
    assert len(got) == n
    for r in rows:
        g = got[r["id_pelanggan"]]
        try:
            d = datetime.datetime.strptime(r["tgl_registrasi"], "%Y-%m-%d").date()
            ok = len(r["tgl_registrasi"]) == 10
        except (TypeError, ValueError):
            d, ok = None, False
        want_parts = (d.year, d.month, d.isoweekday() % 7 + 1) if ok else (None, None, None)
        assert (g.tahun_reg, g.bulan_reg, g.hari_dalam_minggu) == want_parts
        assert g.jk_index == jk.get(r["jenis_kelamin"]) and g.kota_index == kota.get(r["kota"])
        assert g.jk_ohe == ohe(jk.get(r["jenis_kelamin"]), k_jk)
        assert g.kota_ohe == ohe(kota.get(r["kota"]), k_kota)
        tf = tfs[r["id_pelanggan"]]
        want = [tf.get(b, 0) * math.log((n + 1) / (df.get(b, 0) + 1)) for b in range(20)]
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(g.tfidf, want))
