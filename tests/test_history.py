"""Reports on past passes, on rows made up for the tests."""

from datetime import datetime

from parcelpoint.plans.history import geocode_pass_report, lost_updates

T1, T2, T3, T4 = (datetime(2016, 11, day, 7, 15) for day in (1, 2, 3, 4))
RESULTS = "result_id long, run_ts timestamp_ntz, base_id long, parcel_no string, lookup_key string, x int, y int"
SNAPSHOTS = "base_id long, run_ts timestamp_ntz, x int, y int, geocoded_at timestamp_ntz, geocoded_parcel string, geocoded_address string"


def results(spark):
    return spark.createDataFrame([
        (1, T1, 1, "P", "K", None, None), (2, T1, 1, "P", "K", 5, 6),  # the retry counts
        (3, T1, 2, None, "K", 5, 6), (4, T1, 3, "P", "K", 0, 0), (5, T1, 4, "P", "K", 5, None),
        (6, T1, 5, "P", "K", 5, 6), (7, T3, 1, "P", "K", 5, 6),
    ], RESULTS)


def test_pass_report(spark):
    runs = spark.createDataFrame([(T1, datetime(2016, 11, 2, 8, 16, 1, 500_000)), (T2, None), (T4, T4)], "run_ts timestamp_ntz, finished_at timestamp_ntz")
    got = {tuple(r) for r in geocode_pass_report(runs, results(spark)).collect()}
    assert got == {(T1, 5, 3, 1, 90061.5), (T2, 0, 0, 0, None), (T3, 1, 1, 0, None), (T4, 0, 0, 0, 0.0)}


def test_lost_updates(spark):
    snapshots = spark.createDataFrame([
        (1, T2, 5, 6, T1, "P", "K"), (1, T2, 5, 6, T1, "P", "K"),  # arrived
        (2, T2, 5, 6, T1, None, "K"),  # arrived: no parcel number on either side
        (5, T2, 5, 7, T1, "P", "K"), (5, T3, 5, 6, T1, "P", "K"),  # only the next snapshot counts
    ], SNAPSHOTS)
    assert [tuple(r) for r in lost_updates(results(spark), snapshots).collect()] == [(T1, 5, T2)]
