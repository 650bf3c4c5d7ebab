"""Geocoding: resolve candidates to coordinates and write them back.

``resolution`` is the one plan behind the flagship result and every
report: candidates, their newest valid address point, their parcel
centroid, the choice and the rounding. A pass materializes it once in its
run folder and derives the updates table, the rejects log and the next
permits snapshot from that copy, so the candidate plan runs once per pass
however many outputs it feeds.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpoint.operators.geometry import parcel_points
from parcelpoint.operators.projects import CUTOFF_YEAR
from parcelpoint.operators.resolve import attach_points, choose
from parcelpoint.operators.util import broadcast_if_small
from parcelpoint.session import time_limit, work_dir
from parcelpoint.operators.sites import keyed_valid_sites, latest_per_key
from parcelpoint.plans.candidates import candidate_rows
from parcelpoint.sinks.attempts import claim, completed, file_versions, write_once
from parcelpoint.sinks.logs import APPLICATION, append, reject_rows, run_id_for
from parcelpoint.sinks.writeback import apply_updates, stage_updates
from parcelpoint.sources.tables import TableSet

# Largest updates table broadcast to the write-back join; larger ones are
# shuffled with the permits on base_id.
UPDATE_BROADCAST_ROWS = 500_000

GEOCODE_COLUMNS = [
    "base_id",
    "lookup_key",
    "parcel_no",
    "address_x",
    "address_y",
    "parcel_x",
    "parcel_y",
    "source",
    "x",
    "y",
    "rejected",
]


def requested_points(candidates: DataFrame, t: TableSet) -> tuple[DataFrame, DataFrame]:
    """Address points and parcel centroids of only the keys the candidates request.

    Both lookups are exact per key, so restricting the GIS layers to the
    requested keys first (a semi join) changes no joined row, while the union
    geometry then runs only over the candidates' parcels.
    """
    keys = candidates.select("lookup_key").distinct()
    pins = candidates.select(F.col("parcel_no").alias("pin")).distinct()
    sites = keyed_valid_sites(t.address_sites).join(keys, "lookup_key", "left_semi")
    shapes = t.parcel_shapes.join(pins, "pin", "left_semi")
    return latest_per_key(sites), parcel_points(shapes)


def resolve(candidates: DataFrame, t: TableSet, split_hot_keys: bool = False) -> DataFrame:
    """Attach both points to ``candidates`` and choose, round and flag their coordinates."""
    address, parcel = requested_points(candidates, t)
    return choose(attach_points(candidates, address, parcel, split_hot_keys))


def resolution(
    t: TableSet,
    cutoff_year: int = CUTOFF_YEAR,
    require_stale: bool = True,
    extra_columns: tuple[str, ...] = (),
    restrict_children: bool = False,
) -> DataFrame:
    """Every candidate with lookups, choice, rounded pair and outcome flags."""
    cands = candidate_rows(
        t, cutoff_year, require_stale, extra_columns=extra_columns, restrict_children=restrict_children
    )
    # Written once to the shared checkpoint folder, so the lookups and the
    # geometry's parcel filter read a small table instead of repeating the
    # eligibility plan in each of their branches.
    work_dir(t.spark)
    return resolve(cands.checkpoint(eager=True), t)


def geocode_permits(t: TableSet, cutoff_year: int = CUTOFF_YEAR) -> DataFrame:
    """Flagship: each candidate's stored lookups, source and rounded coordinates."""
    return resolution(t, cutoff_year).select(*GEOCODE_COLUMNS)


def choose_coordinates(t: TableSet, cutoff_year: int = CUTOFF_YEAR) -> DataFrame:
    """Each candidate's source and unrounded chosen pair."""
    return resolution(t, cutoff_year).select("base_id", "source", "chosen_x", "chosen_y")


def attach_address_point(t: TableSet, cutoff_year: int = CUTOFF_YEAR) -> DataFrame:
    """Each candidate with its address point, or zeros on a miss."""
    return resolution(t, cutoff_year).select(
        "base_id", F.col("a_hit").alias("matched"), "address_x", "address_y"
    )


def attach_parcel_point(t: TableSet, cutoff_year: int = CUTOFF_YEAR) -> DataFrame:
    """Each candidate with its parcel centroid, or zeros on a miss."""
    return resolution(t, cutoff_year).select("base_id", F.col("p_hit").alias("matched"), "parcel_x", "parcel_y")


def resolved_only(res: DataFrame) -> DataFrame:
    """Resolved candidates (not rejected, rounded x not 0): the rows written back."""
    return res.where("resolved").select("base_id", "x", "y")


def _claimed_time(t: TableSet, out_dir: str, run_ts: str | _dt.datetime | None, facts: dict[str, str]) -> str:
    """Claim the run folder; the run time is the given one, else that of an earlier attempt, else now."""
    if run_ts is None and completed(t.spark, f"{out_dir}/run") is None:
        run_ts = _dt.datetime.now().replace(microsecond=0)
    return claim(t.spark, out_dir, {**facts, "run_ts": None if run_ts is None else str(run_ts)})["run_ts"]


@dataclass
class PassResult:
    """Locations written by one geocoding pass."""

    snapshot: str
    updates: str
    rejects: str
    resolution: str
    run_ts: str


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once under ``path`` (skipped when an earlier attempt completed it) and read it back.

    A pass rerun with the same folder resumes after its last completed
    step; nothing an earlier attempt wrote is removed.
    """
    return df.sparkSession.read.parquet(write_once(df, path))


def _input_digest(t: TableSet) -> str:
    """One value for the files behind all input tables, their sizes and modification times."""
    digest = hashlib.sha256()
    for name in ("permits", "master_permits", "assoc_permits", "inspections", "inspection_codes", "address_sites", "parcel_shapes"):
        files = file_versions(t.spark, getattr(t, name).inputFiles())
        digest.update("\n".join([name, *sorted(map(" ".join, files.items()))]).encode())
    return digest.hexdigest()


def run_pass(
    t: TableSet,
    out_dir: str,
    rejects_path: str,
    run_ts: str | _dt.datetime | None = None,
    cutoff_year: int = CUTOFF_YEAR,
    require_stale: bool = True,
    batch_size: int | None = None,
    application: str = APPLICATION,
    lookup_seconds: float | None = None,
    write_seconds: float | None = None,
) -> PassResult:
    """One pass: resolve candidates, write updates, append rejects, write the next snapshot.

    ``out_dir`` is the pass's own folder; the snapshot goes to
    ``out_dir/snapshot`` and never over the input. Rerunning with the same
    folder resumes after the last completed step, and raises if the input
    files or parameters are not those of the first run. ``batch_size`` keeps
    only the candidates with the smallest ids. ``run_ts`` is fixed once for
    every output of the pass; a retry without one takes that of the first run.
    The pass fails when its lookups take over ``lookup_seconds`` or writing the
    snapshot takes over ``write_seconds``; a rerun goes on from there.
    """
    spark = t.spark
    facts = {
        "inputs": _input_digest(t),
        "cutoff_year": str(cutoff_year),
        "require_stale": str(require_stale),
        "batch_size": str(batch_size),
        "application": application,
    }
    run_ts = _claimed_time(t, out_dir, run_ts, facts)
    cands = candidate_rows(t, cutoff_year, require_stale)
    if batch_size is not None:
        cands = cands.orderBy("base_id").limit(batch_size)
    # Candidates are written once: the lookups, the geometry's parcel filter
    # and the main join all read this copy instead of re-planning the
    # eligibility joins in every branch.
    cands = _materialize(cands, f"{out_dir}/candidates")
    with time_limit(spark, lookup_seconds):
        res = _materialize(resolve(cands, t, split_hot_keys=True), f"{out_dir}/resolution")
    updates = _materialize(stage_updates(res), f"{out_dir}/updates")
    append(reject_rows(res, application), rejects_path, run_id_for(out_dir))
    small = broadcast_if_small(updates, max_rows=UPDATE_BROADCAST_ROWS)
    with time_limit(spark, write_seconds):
        snapshot = write_once(apply_updates(t.permits, small, run_ts, check_unique=False), f"{out_dir}/snapshot")
    return PassResult(
        snapshot, completed(spark, f"{out_dir}/updates"), rejects_path, completed(spark, f"{out_dir}/resolution"), run_ts
    )


def geocode_pass(
    t: TableSet,
    out_dir: str,
    run_ts: str | _dt.datetime | None = None,
    cutoff_year: int = CUTOFF_YEAR,
    rejects_path: str | None = None,
) -> DataFrame:
    """One full pass over all candidates; returns the next permits snapshot."""
    result = run_pass(t, out_dir, rejects_path or f"{out_dir}/rejects", run_ts, cutoff_year)
    return t.spark.read.parquet(result.snapshot)


def full_regeocode(
    t: TableSet,
    out_dir: str,
    run_ts: str | _dt.datetime | None = None,
    cutoff_year: int = CUTOFF_YEAR,
    rejects_path: str | None = None,
) -> DataFrame:
    """A pass that ignores stored geocoding state, after the GIS layers were rebuilt."""
    result = run_pass(
        t, out_dir, rejects_path or f"{out_dir}/rejects", run_ts, cutoff_year, require_stale=False
    )
    return t.spark.read.parquet(result.snapshot)


def batched_drain(
    t: TableSet,
    out_dir: str,
    batch_size: int = 1000,
    max_passes: int = 11,
    run_ts: str | _dt.datetime | None = None,
    cutoff_year: int = CUTOFF_YEAR,
    rejects_path: str | None = None,
) -> DataFrame:
    """Repeated capped passes, each from the previous snapshot, until a short batch or ``max_passes``.

    Unresolved candidates stay candidates and take batch places again. The
    number of candidates of each pass is written to ``out_dir/passes``.
    """
    facts = {"inputs": _input_digest(t), "batch_size": str(batch_size), "max_passes": str(max_passes), "cutoff_year": str(cutoff_year)}
    run_ts = _claimed_time(t, out_dir, run_ts, facts)
    spark = t.spark
    current = t
    log = []
    for k in range(1, max_passes + 1):
        result = run_pass(
            current, f"{out_dir}/pass_{k:03d}", rejects_path or f"{out_dir}/rejects", run_ts, cutoff_year, batch_size=batch_size
        )
        n = spark.read.parquet(result.resolution).count()
        log.append((k, n))
        current = current.replace(permits=spark.read.parquet(result.snapshot))
        if n < batch_size:
            break
    write_once(spark.createDataFrame(log, "pass int, candidates long"), f"{out_dir}/passes")
    return current.permits
