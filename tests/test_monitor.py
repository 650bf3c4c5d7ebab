"""Alert windows, the backlog alert and staleness cases."""

import datetime as dt

import pytest

from parcelpoint.functions.clock import in_alert_window
from parcelpoint.operators.permits import stale_flags
from parcelpoint.plans.monitor import backlog_alert


@pytest.mark.parametrize(
    "hh, mm, ss, inside",
    [(7, 0, 0, True), (7, 29, 59, True), (14, 0, 0, True), (14, 29, 59, True),
     (6, 59, 59, False), (7, 30, 0, False), (14, 30, 0, False), (19, 10, 0, False)],
)
def test_alert_window(spark, hh, mm, ss, inside):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 1, hh, mm, ss),)], "ts timestamp_ntz")
    assert df.select(in_alert_window("ts")).first()[0] is inside


@pytest.mark.parametrize("n, run_ts, fires", [
    (1, "2024-02-01 07:00:00", True), (49, "2024-02-01 07:29:00", True), (49, "2024-02-01 14:00:00", True),
    (1, "2024-02-01 14:29:00", True), (0, "2024-02-01 07:15:00", False), (50, "2024-02-01 07:15:00", False),
    (10, "2024-02-01 06:59:00", False), (10, "2024-02-01 07:30:00", False), (10, "2024-02-01 14:30:00", False),
])
def test_backlog_alert(spark, n, run_ts, fires):
    cands = spark.range(n).withColumnRenamed("id", "base_id")
    rows = backlog_alert(cands, run_ts).collect()
    assert len(rows) == (1 if fires else 0)
    if fires:
        assert rows[0].backlog == n


@pytest.mark.parametrize("parcel, stored, geocoded, ignore_case, stale", [
    ("P1", "P1", False, False, True),
    ("P1", "P1", True, False, False),
    ("P1", "P1 ", True, False, False),
    ("P1", " P1", True, False, True),
    ("P1", "P2", True, False, True),
    ("P1", None, True, False, True),
    ("P1", "p1", True, False, True),
    ("P1", "p1", True, True, False),
    (None, "P1", True, False, False),
])
def test_staleness(spark, parcel, stored, geocoded, ignore_case, stale):
    ts = dt.datetime(2020, 1, 1) if geocoded else None
    df = spark.createDataFrame(
        [("K", parcel, ts, stored, "K")],
        "lookup_key string, parcel_no string, geocoded_at timestamp_ntz, geocoded_parcel string, geocoded_address string",
    )
    f = stale_flags(df, ignore_case)
    assert df.select(f["never"] | f["parcel_changed"] | f["address_changed"]).first()[0] is stale
