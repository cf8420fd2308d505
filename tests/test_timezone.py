"""Dates and times come out the same whatever the session time zone."""

import pytest

from marketlab.plans import bars, sentiment, ticks

JOBS = [bars.trade_daily_vwap, sentiment.post_dates, ticks.tick_parse]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_session_zone_does_not_matter(spark, small_tables, job):
    def run(zone):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            df = job(spark, small_tables)
            cols = [c for c, t in df.dtypes if t != "timestamp"]
            stamps = [c for c, t in df.dtypes if t == "timestamp"]
            out = df.selectExpr(*cols, *[f"unix_micros({c}) AS {c}" for c in stamps])
            return sorted(map(tuple, out.collect()), key=repr)
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")

    assert run("UTC") == run("Pacific/Kiritimati")
