"""One complete scheduled run: geocode the backlog, write it back, alert on the rest, record the run."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpoint import schemas
from parcelpoint.operators.permits import has_parcel, project_permits, stale_permits
from parcelpoint.operators.projects import CUTOFF_YEAR
from parcelpoint.plans.geocode import run_pass
from parcelpoint.plans.monitor import ALERT_HIGH, ALERT_LOW, backlog_alert, outbox_rows
from parcelpoint.sinks.attempts import read_once
from parcelpoint.sinks.logs import append, run_id_for
from parcelpoint.sinks.writeback import run_timestamp
from parcelpoint.sources.tables import TableSet


@dataclass(frozen=True)
class Logs:
    """Tables that all runs add to: rejected candidates, queued notifications, and the runs themselves."""

    rejects: str
    outbox: str
    runs: str

    @classmethod
    def under(cls, folder: str) -> "Logs":
        return cls(*(f"{folder}/{name}" for name in ("rejects", "outbox", "runs")))


def left_over(candidates: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The rows of the new snapshot that still need geocoding.

    Only earlier candidates can: the write-back touches no other row, and
    eligibility does not depend on it.
    """
    written = snapshot.join(candidates.select("base_id"), "base_id", "left_semi")
    return stale_permits(has_parcel(project_permits(written)))


def scheduled_run(
    t: TableSet,
    out_dir: str,
    logs: Logs,
    run_ts: str | _dt.datetime | None = None,
    cutoff_year: int = CUTOFF_YEAR,
    alert_low: int = ALERT_LOW,
    alert_high: int = ALERT_HIGH,
    lookup_seconds: float | None = 60.0,
    write_seconds: float | None = 60.0,
) -> DataFrame:
    """Run one pass over the whole backlog; returns the row added to the run log.

    The new permits snapshot goes to ``out_dir/snapshot``. Rerunning a failed
    run with the same folder continues it and repeats no log row. ``run_ts`` is
    by default the time of the first attempt. The limits suit a county's tables; larger ones need more.
    """
    spark = t.spark
    done = run_pass(
        t, out_dir, logs.rejects, run_ts, cutoff_year, lookup_seconds=lookup_seconds, write_seconds=write_seconds
    )
    found = spark.read.parquet(done.resolution)
    remaining = left_over(found, spark.read.parquet(done.snapshot))
    run = run_id_for(out_dir)
    append(outbox_rows(backlog_alert(remaining, done.run_ts, alert_low, alert_high)), logs.outbox, run)
    alerts = read_once(spark, f"{logs.outbox}/run_id={run}").count()
    counts = found.agg(
        F.count(F.lit(1)).alias("candidates"), F.count_if("resolved").alias("resolved"), F.count_if("rejected").alias("rejected")
    )
    row = counts.select(
        run_timestamp(done.run_ts).alias("run_ts"), "*", F.lit(remaining.count()).cast("long").alias("remaining"), F.lit(alerts > 0).alias("alerted")
    )
    append(row.select(*schemas.RUNS.fieldNames()), logs.runs, run)
    return read_once(spark, f"{logs.runs}/run_id={run}")
