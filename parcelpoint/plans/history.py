"""What past geocoding passes found, and whether it reached the permits table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelpoint.functions.keys import permit_key
from parcelpoint.operators.inspections import finalled_permits
from parcelpoint.operators.permits import has_parcel_cond, stale_flags
from parcelpoint.operators.projects import CUTOFF_YEAR, with_eligibility
from parcelpoint.sources.tables import TableSet

# Results that the pass meant to write to the permits table.
UPDATE = "x is not null and y is not null and x != 0"


def last_results(results: DataFrame) -> DataFrame:
    """Per pass and permit the result written last; a retried pass writes results again."""
    others = [c for c in results.columns if c not in ("run_ts", "base_id", "result_id")]
    last = results.groupBy("run_ts", "base_id").agg(F.max_by(F.struct(*others), "result_id").alias("r"))
    return last.select("run_ts", "base_id", "r.*")


def geocode_pass_report(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Per pass its candidates, resolved and rejected permits, and its run time in seconds (NULL if it never ended)."""
    counts = last_results(results.select("run_ts", "base_id", "result_id", "x", "y")).groupBy("run_ts").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(F.expr(UPDATE)).alias("resolved"),
        F.count_if(F.col("x").isNull() | F.col("y").isNull()).alias("rejected"),
    )
    took = F.col("finished_at") - F.col("run_ts")
    parts = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60, "SECOND": 1}
    seconds = sum((F.date_part(F.lit(p), took).cast("double") * n for p, n in parts.items()), F.lit(0.0))
    return counts.join(runs, "run_ts", "full").select(
        "run_ts", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("candidates", "resolved", "rejected")), seconds.alias("seconds")
    )


def lost_updates(results: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Updates that the next snapshot of the permits table does not show: ``run_ts, base_id, checked_ts``.

    Updates of passes after the last snapshot cannot be checked and have no row.
    """
    updates = last_results(results).where(UPDATE)
    # One row per pass, so ordering all of them in one task stays small.
    passes = (
        snapshots.select("run_ts", F.col("run_ts").alias("snapshot")).distinct()
        .unionByName(results.select("run_ts", F.lit(None).cast("timestamp_ntz").alias("snapshot")).distinct())
        .groupBy("run_ts").agg(F.max("snapshot").alias("snapshot"))
    )
    later = Window.orderBy("run_ts").rowsBetween(1, Window.unboundedFollowing)
    checked = passes.select("run_ts", F.min("snapshot").over(later).alias("checked_ts")).where("checked_ts is not null")
    stored = snapshots.select(
        F.col("run_ts").alias("checked_ts"), "base_id", F.col("geocoded_at").alias("run_ts"), "x", "y",
        F.col("geocoded_parcel").alias("stored_parcel"), F.col("geocoded_address").alias("stored_key"),
    )
    keys = ["checked_ts", "base_id", "run_ts", "x", "y"]
    u, s = updates.join(F.broadcast(checked), "run_ts").alias("u"), stored.alias("s")
    same = [F.col(f"u.{k}") == F.col(f"s.{k}") for k in keys]
    same += [F.col("u.parcel_no").eqNullSafe(F.col("s.stored_parcel")), F.col("u.lookup_key").eqNullSafe(F.col("s.stored_key"))]
    return u.join(s, same, "left_anti").select("run_ts", "base_id", "checked_ts")


def candidate_history(snapshots: DataFrame, t: TableSet, cutoff_year: int = CUTOFF_YEAR) -> DataFrame:
    """Per permit and run in which it was a geocoding candidate, why: never geocoded, parcel or address changed.

    ``snapshots`` holds the permits table as each run found it. Whether a
    project is eligible does not depend on the snapshot, so it is worked out once.
    """
    rows = snapshots.withColumn("lookup_key", permit_key()).where(has_parcel_cond())
    reasons = rows.select("base_id", "run_ts", *(flag.alias(name) for name, flag in stale_flags(rows).items()))
    stale = reasons.where("never or parcel_changed or address_changed")
    names = [c for c in stale.columns if c not in ("base_id", "run_ts")]
    runs = stale.groupBy("base_id", "run_ts").agg(*(F.bool_or(c).alias(c) for c in names))
    finalled = finalled_permits(t.inspections, t.inspection_codes)
    known = with_eligibility(runs, t.master_permits, t.assoc_permits, finalled, cutoff_year)
    return known.where("eligible").select("base_id", "run_ts", *names)


def permit_versions(snapshots: DataFrame) -> DataFrame:
    """Snapshots turned into versions: each state of a permit with the runs from and until which it held.

    ``valid_to`` is the first run without the state, NULL while it still holds.
    A state that comes back after a change or a gap starts a new version.
    """
    state = [c for c in snapshots.columns if c not in ("base_id", "run_ts")]
    order = Window.orderBy("run_ts")  # over one row a run
    runs = snapshots.select("run_ts").distinct().select("run_ts", F.row_number().over(order).alias("run"), F.lead("run_ts").over(order).alias("next_ts"))
    held = snapshots.distinct().join(F.broadcast(runs), "run_ts")
    series = F.col("run") - F.row_number().over(Window.partitionBy("base_id", *state).orderBy("run"))
    versions = held.withColumn("series", series).groupBy("base_id", *state, "series")
    return versions.agg(F.min("run_ts").alias("valid_from"), F.max_by("next_ts", "run").alias("valid_to")).select("base_id", "valid_from", "valid_to", *state)
