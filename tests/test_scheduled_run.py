"""Scheduled runs with their logs and time limits, and what snapshots say about past ones."""

import datetime as dt

import pytest

from parcelpoint import jobs, schemas
from parcelpoint.plans.candidates import stale_reasons
from parcelpoint.plans.history import permit_versions
from parcelpoint.plans.schedule import Logs, scheduled_run
from parcelpoint.sinks.logs import read_log
from parcelpoint.sources import load_tables

AT = "2024-02-01 07:15:00"


def test_run_keeps_logs_and_leaves_nothing_to_resolve(spark, odd, tmp_path):
    t, logs = load_tables(spark, odd), Logs.under(f"{tmp_path}/logs")
    run = scheduled_run(t, f"{tmp_path}/one", logs, AT, alert_high=10_000, lookup_seconds=600, write_seconds=600).first()
    assert run.run_ts == dt.datetime.fromisoformat(AT)
    assert run.candidates == jobs.geocode_candidates(spark, odd).count() and run.resolved == jobs.resolved_only(spark, odd).count() > 0
    assert run.remaining == run.candidates - run.resolved and run.alerted
    assert read_log(spark, logs.rejects).count() == run.rejected > 0
    assert read_log(spark, logs.outbox).count() == 1

    # Repeated in the same folder, the run adds no log row.
    assert scheduled_run(t, f"{tmp_path}/one", logs, AT, alert_high=10_000).first() == run
    assert read_log(spark, logs.runs).count() == 1 and read_log(spark, logs.outbox).count() == 1

    written = t.replace(permits=spark.read.parquet(f"{tmp_path}/one/snapshot").select(*schemas.PERMIT_COLUMNS))
    again = scheduled_run(written, f"{tmp_path}/two", logs, "2024-02-01 08:15:00", alert_high=10_000, lookup_seconds=600, write_seconds=600).first()
    assert (again.candidates, again.resolved, again.remaining, again.alerted) == (run.remaining, 0, run.remaining, False)
    assert read_log(spark, logs.runs).count() == 2 and read_log(spark, logs.outbox).count() == 1


@pytest.mark.parametrize("limit", ["lookup_seconds", "write_seconds"])
def test_late_runs_fail_and_can_go_on(spark, small, tmp_path, limit):
    t, logs = load_tables(spark, small), Logs.under(f"{tmp_path}/logs")
    limits = {"lookup_seconds": 600, "write_seconds": 600}
    with pytest.raises(Exception, match="cancel|not done within"):
        scheduled_run(t, f"{tmp_path}/run", logs, AT, **{**limits, limit: 0.001})
    assert read_log(spark, logs.runs) is None
    run = scheduled_run(t, f"{tmp_path}/run", logs, AT, **limits).first()
    assert run.remaining == run.candidates - run.resolved
    assert read_log(spark, logs.runs).count() == 1


def snapshots(spark, path):
    return spark.read.schema(schemas.PERMIT_HISTORY).parquet(f"{path}/permit_snapshots.parquet")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_candidate_history_is_that_of_each_snapshot(spark, data_root, name):
    path, want = f"{data_root}/{name}", {}
    rows, t = snapshots(spark, path), load_tables(spark, path)
    for (run,) in rows.select("run_ts").distinct().collect():
        permits = rows.where(rows.run_ts == run).select(*schemas.PERMIT_COLUMNS)
        for base_id, *flags in stale_reasons(t.replace(permits=permits)).collect():
            want[base_id, run] = [a or b for a, b in zip(flags, want.get((base_id, run), [False] * 3))]
    got = [tuple(r) for r in jobs.candidate_history(spark, path).collect()]
    assert want and len(got) == len(want) and {r[:2]: list(r[2:]) for r in got} == want


def test_versions_rebuild_every_snapshot(spark, odd):
    rows, versions = snapshots(spark, odd), jobs.permit_versions(spark, odd).cache()
    for (run,) in rows.select("run_ts").distinct().collect():
        then = versions.where((versions.valid_from <= run) & (versions.valid_to.isNull() | (versions.valid_to > run)))
        want = rows.where(rows.run_ts == run).select(*schemas.PERMIT_COLUMNS).distinct()
        got = then.select(*schemas.PERMIT_COLUMNS)
        assert got.count() == want.count() and got.exceptAll(want).isEmpty()


def test_versions_begin_anew_after_a_gap(spark):
    day = lambda n: dt.datetime(2016, 11, n)
    rows = [(1, day(1), "a"), (1, day(1), "a"), (1, day(2), "a"), (1, day(3), None), (1, day(4), None), (1, day(5), "a"), (2, day(2), "a "), (2, day(4), "a ")]
    got = permit_versions(spark.createDataFrame(rows, "base_id long, run_ts timestamp_ntz, city string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (1, day(1), day(3), "a"), (1, day(3), day(5), None), (1, day(5), None, "a"), (2, day(2), day(3), "a "), (2, day(4), day(5), "a "),
    ], key=str)
