"""Wall-clock parsing and hour windows do not depend on the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lumbung.functions.sales import event_instant, instant_to_wall_clock, wall_clock_time

# Made-up sale times, including a daylight-saving gap in New York and forms that must not parse.
TIMES = ["2024-03-10 02:30:00", "2024-03-01 07:00:21", "2024-12-31 23:59:59", "2024/03/01 07:00:21",
         "2024-03-01T07:00:21+07:00", "2024-02-30 01:00:00", None]


def parts(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TIMES)], "i int, s string")
    t = wall_clock_time(F.col("s"))
    fields = df.select("i", t, F.year(t), F.month(t), F.dayofweek(t)).orderBy("i").collect()
    # A window expression drops rows without a time, so hours are taken over parsed rows only.
    timed = df.where(event_instant(F.col("s")).isNotNull())
    hours = dict(timed.select("i", instant_to_wall_clock(F.window(event_instant(F.col("s")), "1 hour").start)).collect())
    return [tuple(r)[1:] + (hours.get(r.i),) for r in fields]


@pytest.mark.parametrize("zone", ["Asia/Jakarta", "America/New_York", "Asia/Kathmandu"])
def test_time_parts_ignore_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        base = parts(spark)
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert parts(spark) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [b[0] is None for b in base] == [False, False, False, True, True, True, True]
    assert str(base[1][0]) == "2024-03-01 07:00:21" and str(base[1][4]) == "2024-03-01 07:00:00"
    assert base[0][3] == 1  # 2024-03-10 was a Sunday
