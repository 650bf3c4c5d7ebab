"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads the seven tables from ``path`` with their declared
schemas and returns a DataFrame. Jobs that write (snapshots, logs,
quarantine tables, streaming state) write into a new run folder under the
session's work folder (see :func:`parcelpoint.session.work_dir`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelpoint.functions.clock import in_alert_window as _alert_window
from parcelpoint.functions.numbers import round_half_even_int
from parcelpoint.operators import geometry, inspections as insp, permits as perm, projects, sites
from parcelpoint.plans import candidates as cand
from parcelpoint.plans import geocode as geo
from parcelpoint.plans import history, repair
from parcelpoint.plans.activity import permit_map_tiles as _map_tiles
from parcelpoint.plans.schedule import Logs, scheduled_run as _scheduled_run
from parcelpoint.plans.site_groups import site_groups as _site_groups
from parcelpoint.session import run_folder, time_limit, work_dir
from parcelpoint.sinks.writeback import stamp_updates as _stamp
from parcelpoint.sources.tables import TableSet, load_tables, read_table
from parcelpoint.sources.tables import parameterized_scan as _parameterized_scan
from parcelpoint.sources.tables import typed_scan as _typed_scan
from parcelpoint import schemas

# Run time used by the jobs, so repeated runs produce identical snapshots.
DEFAULT_RUN_TS = "2024-02-01 07:15:00"


def _t(spark: SparkSession, path: str) -> TableSet:
    return load_tables(spark, path)


def _log_table(spark: SparkSession, name: str) -> str:
    """Append-only table shared by all runs under the work folder (rejects, outbox)."""
    return f"{work_dir(spark)}/{name}"


def _stream_folder(spark: SparkSession, job: str, source: str, schema: StructType) -> str:
    """Where the stream of ``job`` over ``source`` keeps its progress, so the next call resumes it."""
    from parcelpoint.streaming.common import progress_folder

    folder = f"{work_dir(spark)}/{job}/{uuid.uuid5(uuid.NAMESPACE_URL, source).hex}"
    return progress_folder(spark, folder, source, schema)


def _append_run_rows(spark: SparkSession, rows: DataFrame, job: str, table: str) -> DataFrame:
    """Write this run's rows once, add them to the shared table, and return them."""
    from parcelpoint.sinks.logs import append, run_id_for

    folder = run_folder(spark, job)
    rows.write.parquet(f"{folder}/{table}")
    mine = spark.read.parquet(f"{folder}/{table}")
    append(mine, _log_table(spark, table), run_id_for(folder))
    return mine


# --- scans -----------------------------------------------------------------


def typed_scan(spark: SparkSession, path: str) -> DataFrame:
    """The permits table read into its declared schema."""
    return _typed_scan(spark, f"{path.rstrip('/')}/permits.parquet", schemas.PERMITS)


def parameterized_scan(spark: SparkSession, path: str, timeout_s: float = 60.0) -> DataFrame:
    """Inspection requests of 2015, bounds bound as parameters; the scan is cut off after ``timeout_s``."""
    df = _parameterized_scan(spark, _t(spark, path).inspections)
    out = run_folder(spark, "parameterized_scan")
    with time_limit(spark, timeout_s):
        df.write.parquet(out)
    return spark.read.parquet(out)


# --- permits and projects --------------------------------------------------


def project_permits(spark: SparkSession, path: str) -> DataFrame:
    """Permits reduced to the address key and the stored columns geocoding reads."""
    return perm.project_permits(_t(spark, path).permits)


def permit_address_key(spark: SparkSession, path: str) -> DataFrame:
    """Each permit's address lookup key."""
    return perm.project_permits(_t(spark, path).permits).select("base_id", "lookup_key")


def has_parcel(spark: SparkSession, path: str) -> DataFrame:
    """Permits whose parcel number holds a non-space character."""
    return perm.has_parcel(_t(spark, path).permits).select("base_id", "parcel_no")


def stale_permits(spark: SparkSession, path: str) -> DataFrame:
    """Permits never geocoded or whose parcel number or address key changed since."""
    keyed = perm.project_permits(_t(spark, path).permits)
    return perm.stale_permits(keyed).select("base_id", "lookup_key")


def passed_inspections(spark: SparkSession, path: str) -> DataFrame:
    """Inspection requests with a passing result (A or P)."""
    return insp.passed_inspections(_t(spark, path).inspections)


def final_inspections(spark: SparkSession, path: str) -> DataFrame:
    """Inspection requests of a counted final-inspection code, with the code type."""
    t = _t(spark, path)
    return insp.final_inspections(t.inspections, t.inspection_codes)


def passed_final_counts(spark: SparkSession, path: str) -> DataFrame:
    """Per permit number with a passed final: how many of those requests carry an id."""
    t = _t(spark, path)
    return insp.passed_final_counts(t.inspections, t.inspection_codes)


def join_master(spark: SparkSession, path: str) -> DataFrame:
    """Projects with their master permits (NULLs for projects without)."""
    t = _t(spark, path)
    return projects.join_master(t.permits, t.master_permits)


def join_assoc(spark: SparkSession, path: str) -> DataFrame:
    """Every master by associated permit pair of each project."""
    t = _t(spark, path)
    return projects.join_assoc(projects.join_master(t.permits, t.master_permits), t.assoc_permits)


def issued_after(spark: SparkSession, path: str) -> DataFrame:
    """Project pairs issued (master date, else associated date) after the cutoff year."""
    return projects.issued_after(join_assoc(spark, path))


def open_permits(spark: SparkSession, path: str) -> DataFrame:
    """Project pairs with an open master and an unvoided associated permit."""
    return projects.open_permits(join_assoc(spark, path))


def without_passed_final(spark: SparkSession, path: str) -> DataFrame:
    """Project pairs whose associated permit has not passed a final inspection."""
    t = _t(spark, path)
    return projects.without_passed_final(
        join_assoc(spark, path), insp.finalled_permits(t.inspections, t.inspection_codes)
    )


def distinct_permits(spark: SparkSession, path: str) -> DataFrame:
    """Master permits without exact repeated rows."""
    return _t(spark, path).master_permits.distinct()


def project_eligibility(spark: SparkSession, path: str) -> DataFrame:
    """Per project, the four eligibility flags and whether it is eligible."""
    t = _t(spark, path)
    return projects.eligibility_flags(
        t.permits, t.master_permits, t.assoc_permits, t.inspections, t.inspection_codes
    )


# --- candidates ------------------------------------------------------------


def geocode_candidates(spark: SparkSession, path: str) -> DataFrame:
    """Permits that need geocoding: open, recent, with a parcel number, and stale."""
    return cand.geocode_candidates(_t(spark, path))


def stale_reasons(spark: SparkSession, path: str) -> DataFrame:
    """Why each candidate needs geocoding."""
    return cand.stale_reasons(_t(spark, path))


def limit_batch(spark: SparkSession, path: str) -> DataFrame:
    """The batch of candidates with the smallest ids (1000)."""
    return cand.limit_batch(cand.geocode_candidates(_t(spark, path))).select("base_id", "lookup_key", "parcel_no")


def distinct_address_keys(spark: SparkSession, path: str) -> DataFrame:
    """Address keys the candidates need looked up."""
    return cand.distinct_address_keys(cand.geocode_candidates(_t(spark, path)))


def distinct_parcel_keys(spark: SparkSession, path: str) -> DataFrame:
    """Parcel numbers the candidates need looked up."""
    return cand.distinct_parcel_keys(cand.geocode_candidates(_t(spark, path)))


def backlog_count(spark: SparkSession, path: str) -> DataFrame:
    """Number of candidates awaiting geocoding."""
    return cand.backlog_count(cand.geocode_candidates(_t(spark, path)))


# --- address sites ---------------------------------------------------------


def site_address_key(spark: SparkSession, path: str) -> DataFrame:
    """Each address site's lookup key (NULL for incomplete sites)."""
    return sites.site_address_keys(_t(spark, path).address_sites)


def valid_points(spark: SparkSession, path: str) -> DataFrame:
    """Address sites whose x is present."""
    return sites.valid_points(_t(spark, path).address_sites)


def address_points(spark: SparkSession, path: str) -> DataFrame:
    """Newest valid address site per key."""
    return sites.address_points(_t(spark, path).address_sites)


def latest_valid_site(spark: SparkSession, path: str) -> DataFrame:
    """Newest valid address site per key."""
    return sites.address_points(_t(spark, path).address_sites)


def sites_for_keys(spark: SparkSession, path: str) -> DataFrame:
    """Address sites whose key some candidate requests."""
    t = _t(spark, path)
    return sites.sites_for_keys(t.address_sites, cand.distinct_address_keys(cand.geocode_candidates(t)))


def ordered_points(spark: SparkSession, path: str) -> DataFrame:
    """Requested address sites, newest first."""
    return sites_for_keys(spark, path).orderBy(F.desc("object_id"))


def round_coordinates(spark: SparkSession, path: str) -> DataFrame:
    """Address-site coordinates rounded half to even into 32-bit integers."""
    s = _t(spark, path).address_sites
    out = s.select("object_id", round_half_even_int("x").alias("rx"), round_half_even_int("y").alias("ry"))
    return out.withColumn("ok", F.col("rx").isNotNull() & F.col("ry").isNotNull())


# --- parcels ---------------------------------------------------------------


def parcel_union(spark: SparkSession, path: str) -> DataFrame:
    """Per parcel: usable pieces and the area of their union."""
    return geometry.parcel_union(_t(spark, path).parcel_shapes)


def parcel_centroid(spark: SparkSession, path: str) -> DataFrame:
    """Per parcel: union area and area-weighted centroid."""
    return geometry.parcel_centroid(_t(spark, path).parcel_shapes)


def parcel_points(spark: SparkSession, path: str) -> DataFrame:
    """Centroid of each parcel whose union has area."""
    return geometry.parcel_points(_t(spark, path).parcel_shapes)


def valid_centroid_per_parcel(spark: SparkSession, path: str) -> DataFrame:
    """Centroid of each parcel whose union has area."""
    return geometry.parcel_points(_t(spark, path).parcel_shapes)


def approx_parcel_centroid(spark: SparkSession, path: str) -> DataFrame:
    """Parcel centroids within half a unit, without a union where overlaps can't move them further."""
    return geometry.approximate_points(_t(spark, path).parcel_shapes)


def parcel_extent(spark: SparkSession, path: str) -> DataFrame:
    """Bounding box of each parcel's usable polygons."""
    return geometry.parcel_extent(_t(spark, path).parcel_shapes)


def parcel_overlap_area(spark: SparkSession, path: str) -> DataFrame:
    """How much the pieces of multi-piece parcels overlap."""
    return geometry.parcel_overlap_area(_t(spark, path).parcel_shapes)


def centroid_outside_parcel(spark: SparkSession, path: str) -> DataFrame:
    """Parcels whose centroid lies outside the parcel."""
    return geometry.centroid_outside_parcel(_t(spark, path).parcel_shapes)


def parcel_interior_point(spark: SparkSession, path: str) -> DataFrame:
    """A point inside each parcel: its centroid when inside, else the middle of its widest covered span."""
    return geometry.parcel_interior_points(_t(spark, path).parcel_shapes)


def shapes_for_parcels(spark: SparkSession, path: str) -> DataFrame:
    """Parcel polygons whose parcel number some candidate requests."""
    t = _t(spark, path)
    keys = cand.distinct_parcel_keys(cand.geocode_candidates(t)).withColumnRenamed("parcel_no", "pin")
    return t.parcel_shapes.join(keys, "pin", "left_semi").select("shape_id", "pin")


# --- resolution ------------------------------------------------------------


def geocode_permits(spark: SparkSession, path: str) -> DataFrame:
    """Flagship: each candidate's lookups, source and rounded coordinates."""
    return geo.geocode_permits(_t(spark, path))


def choose_coordinates(spark: SparkSession, path: str) -> DataFrame:
    """Each candidate's source and unrounded coordinates."""
    return geo.choose_coordinates(_t(spark, path))


def attach_address_point(spark: SparkSession, path: str) -> DataFrame:
    """Each candidate's address point, or zeros."""
    return geo.attach_address_point(_t(spark, path))


def attach_parcel_point(spark: SparkSession, path: str) -> DataFrame:
    """Each candidate's parcel centroid, or zeros."""
    return geo.attach_parcel_point(_t(spark, path))


def resolved_only(spark: SparkSession, path: str) -> DataFrame:
    """Candidates whose coordinates are written back."""
    return geo.resolved_only(geo.resolution(_t(spark, path)))


def stage_updates(spark: SparkSession, path: str) -> DataFrame:
    """The updates table a write-back consumes."""
    from parcelpoint.sinks.writeback import stage_updates as _stage

    return _stage(geo.resolution(_t(spark, path)))


def stamp_updates(spark: SparkSession, path: str) -> DataFrame:
    """Fingerprints and time recorded for each resolved candidate."""
    return _stamp(geo.resolution(_t(spark, path)), DEFAULT_RUN_TS)


def geocode_pass(spark: SparkSession, path: str) -> DataFrame:
    """One full pass; returns the next permits snapshot."""
    return geo.geocode_pass(
        _t(spark, path), run_folder(spark, "geocode_pass"), DEFAULT_RUN_TS, rejects_path=_log_table(spark, "rejects")
    )


def full_regeocode(spark: SparkSession, path: str) -> DataFrame:
    """A pass that ignores stored geocoding state; returns the next snapshot."""
    return geo.full_regeocode(
        _t(spark, path), run_folder(spark, "full_regeocode"), DEFAULT_RUN_TS, rejects_path=_log_table(spark, "rejects")
    )


def batched_drain(spark: SparkSession, path: str) -> DataFrame:
    """Capped passes until a short batch or the pass limit; returns the final snapshot."""
    return geo.batched_drain(_t(spark, path), run_folder(spark, "batched_drain"), run_ts=DEFAULT_RUN_TS, rejects_path=_log_table(spark, "rejects"))


def reject_log(spark: SparkSession, path: str) -> DataFrame:
    """This run's rejected candidates, also appended to the shared rejects table."""
    from parcelpoint.sinks.logs import reject_rows

    return _append_run_rows(spark, reject_rows(geo.resolution(_t(spark, path))), "reject_log", "rejects")


def in_alert_window(spark: SparkSession, path: str) -> DataFrame:
    """Distinct request times of the inspections, each flagged for the alert windows."""
    ts = read_table(spark, path, "inspections").select(F.col("requested_at").alias("ts"))
    return ts.where(F.col("ts").isNotNull()).distinct().withColumn("in_window", _alert_window("ts"))


# --- monitoring and reports ------------------------------------------------


def backlog_by_city(spark: SparkSession, path: str) -> DataFrame:
    """Candidates per city as typed."""
    from parcelpoint.plans.monitor import backlog_by_city as _by_city

    return _by_city(_t(spark, path))


def backlog_alert(spark: SparkSession, path: str) -> DataFrame:
    """The alert row, if it fires at the default run time; its outbox row is added to the shared outbox."""
    from parcelpoint.plans.monitor import backlog_alert as _alert, outbox_rows
    from parcelpoint.sinks.logs import append, run_id_for

    folder = run_folder(spark, "backlog_alert")
    _alert(cand.geocode_candidates(_t(spark, path)), DEFAULT_RUN_TS).write.parquet(f"{folder}/alert")
    alert = spark.read.parquet(f"{folder}/alert")
    append(outbox_rows(alert), _log_table(spark, "outbox"), run_id_for(folder))
    return alert


def outbox_append(spark: SparkSession, path: str) -> DataFrame:
    """The outbox row this run queues (none when the alert does not fire), appended to the shared outbox."""
    from parcelpoint.plans.monitor import backlog_alert as _alert, outbox_rows

    rows = outbox_rows(_alert(cand.geocode_candidates(_t(spark, path)), DEFAULT_RUN_TS))
    return _append_run_rows(spark, rows, "outbox_append", "outbox")


def unresolved_report(spark: SparkSession, path: str) -> DataFrame:
    """Candidates the pass could not write, with the reason."""
    from parcelpoint.plans.reports import unresolved_report as _report

    return _report(geo.resolution(_t(spark, path)))


def geocode_outcome_counts(spark: SparkSession, path: str) -> DataFrame:
    """Candidates per outcome of the pass."""
    from parcelpoint.plans.reports import geocode_outcome_counts as _counts

    return _counts(geo.resolution(_t(spark, path)))


def match_rate_by_zip(spark: SparkSession, path: str) -> DataFrame:
    """Per zip, how candidates resolve."""
    from parcelpoint.plans.reports import match_rate_by_zip as _rate

    return _rate(geo.resolution(_t(spark, path), extra_columns=("zip",)))


def geocode_disagreement(spark: SparkSession, path: str) -> DataFrame:
    """Candidates whose address point lies far from their parcel centroid."""
    from parcelpoint.plans.reports import geocode_disagreement as _dis

    return _dis(geo.resolution(_t(spark, path)))


def regeocode_on_gis_change(spark: SparkSession, path: str) -> DataFrame:
    """Geocoded permits whose coordinates the current layers would change."""
    from parcelpoint.plans.reports import regeocode_on_gis_change as _regeo

    t = _t(spark, path)
    placed = cand.candidate_rows(t, require_stale=False).where("geocoded_at is not null")
    placed = placed.withColumns({"old_x": F.col("x"), "old_y": F.col("y")}).drop("x", "y")
    work_dir(spark)
    return _regeo(geo.resolve(placed.checkpoint(eager=True), t))


def parcel_fallback_upgrades(spark: SparkSession, path: str) -> DataFrame:
    """Permits placed by parcel whose stored key now has a usable address point."""
    from parcelpoint.plans.reports import parcel_fallback_upgrades as _up

    t = _t(spark, path)
    return _up(t.permits, t.address_sites)


def geocode_pass_report(spark: SparkSession, path: str) -> DataFrame:
    """Candidates, resolved and rejected permits and run time of every past pass."""
    from parcelpoint.plans.history import geocode_pass_report as _report

    folder = path.rstrip("/")
    runs = _typed_scan(spark, f"{folder}/pass_runs.parquet", schemas.PASS_RUNS)
    return _report(runs, _typed_scan(spark, f"{folder}/pass_results.parquet", schemas.PASS_RESULTS))


def lost_updates(spark: SparkSession, path: str) -> DataFrame:
    """Updates of past passes that never reached the permits table."""
    from parcelpoint.plans.history import lost_updates as _lost

    folder = path.rstrip("/")
    results = _typed_scan(spark, f"{folder}/pass_results.parquet", schemas.PASS_RESULTS)
    return _lost(results, _typed_scan(spark, f"{folder}/permit_snapshots.parquet", schemas.PERMIT_SNAPSHOTS))


def _snapshots(spark: SparkSession, path: str) -> DataFrame:
    return _typed_scan(spark, f"{path.rstrip('/')}/permit_snapshots.parquet", schemas.PERMIT_HISTORY)


def candidate_history(spark: SparkSession, path: str) -> DataFrame:
    """The runs in which each permit was a candidate, and why."""
    return history.candidate_history(_snapshots(spark, path), _t(spark, path))


def permit_versions(spark: SparkSession, path: str) -> DataFrame:
    """Every state of each permit with the runs between which it held."""
    return history.permit_versions(_snapshots(spark, path))


def scheduled_run(spark: SparkSession, path: str) -> DataFrame:
    """A whole run at the default time, with its log row; an hour each for lookups and write-back."""
    return _scheduled_run(
        _t(spark, path), run_folder(spark, "scheduled_run"), Logs.under(work_dir(spark)), DEFAULT_RUN_TS, lookup_seconds=3600, write_seconds=3600
    )


# --- sites and places ------------------------------------------------------


def site_groups(spark: SparkSession, path: str) -> DataFrame:
    """Each permit's site: all permits linked by shared parcel numbers and addresses."""
    return _site_groups(_t(spark, path).permits)


def permit_map_tiles(spark: SparkSession, path: str) -> DataFrame:
    """Located and active projects per map tile, for three tile sizes."""
    return _map_tiles(_t(spark, path))


def repair_parcel_numbers(spark: SparkSession, path: str) -> DataFrame:
    """Suggested parcels for permits whose parcel number is missing or unknown."""
    return repair.repair_parcel_numbers(_t(spark, path))


def repair_addresses(spark: SparkSession, path: str) -> DataFrame:
    """Suggested addresses for permits whose address no site has."""
    return repair.repair_addresses(_t(spark, path))


# --- data quality ----------------------------------------------------------


def _quarantine(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    out = f"{run_folder(spark, name)}/quarantine"
    df.write.parquet(out)
    return spark.read.parquet(out)


def validate_permits(spark: SparkSession, path: str) -> DataFrame:
    """Permits with issues that block or distort geocoding, also written to a quarantine table."""
    from parcelpoint.plans.quality import validate_permits as _v

    return _quarantine(spark, _v(_t(spark, path).permits), "validate_permits")


def validate_address_sites(spark: SparkSession, path: str) -> DataFrame:
    """Address sites with missing key parts or unusable coordinates, also written to a quarantine table."""
    from parcelpoint.plans.quality import validate_address_sites as _v

    return _quarantine(spark, _v(_t(spark, path).address_sites), "validate_address_sites")


def validate_parcel_shapes(spark: SparkSession, path: str) -> DataFrame:
    """Parcel polygons with structural defects, also written to a quarantine table."""
    from parcelpoint.plans.quality import validate_parcel_shapes as _v

    return _quarantine(spark, _v(_t(spark, path).parcel_shapes), "validate_parcel_shapes")


def stored_state_audit(spark: SparkSession, path: str) -> DataFrame:
    """Permits whose stored geocoding state is inconsistent."""
    from parcelpoint.plans.quality import stored_state_audit as _audit

    return _audit(_t(spark, path).permits)


def orphan_references(spark: SparkSession, path: str) -> DataFrame:
    """Counts of references between tables that point at nothing."""
    from parcelpoint.plans.quality import orphan_references as _orphans

    t = _t(spark, path)
    return _orphans(t.permits, t.master_permits, t.assoc_permits, t.inspections, t.inspection_codes, t.parcel_shapes)


def inspection_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Inspection requests entered more than once."""
    from parcelpoint.plans.quality import inspection_duplicates as _dups

    return _dups(_t(spark, path).inspections)


def unknown_inspection_codes(spark: SparkSession, path: str) -> DataFrame:
    """Inspection codes missing from the code table."""
    from parcelpoint.plans.quality import unknown_inspection_codes as _unknown

    t = _t(spark, path)
    return _unknown(t.inspections, t.inspection_codes)


def inspection_result_summary(spark: SparkSession, path: str) -> DataFrame:
    """Requests per code and result with the code's final flag."""
    from parcelpoint.plans.quality import inspection_result_summary as _summary

    t = _t(spark, path)
    return _summary(t.inspections, t.inspection_codes)


def permits_per_parcel(spark: SparkSession, path: str) -> DataFrame:
    """Permits per parcel number."""
    from parcelpoint.plans.quality import permits_per_parcel as _ppp

    return _ppp(_t(spark, path).permits)


def heavy_parcel_numbers(spark: SparkSession, path: str) -> DataFrame:
    """Parcel numbers used by an outsized share of permits."""
    from parcelpoint.plans.quality import heavy_parcel_numbers as _heavy

    return _heavy(_t(spark, path).permits)


def approx_distinct_keys(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct address keys per city."""
    from parcelpoint.plans.quality import approx_distinct_keys as _adk

    return _adk(_t(spark, path).permits)


def address_key_ambiguity(spark: SparkSession, path: str) -> DataFrame:
    """Address keys carried by valid sites at different places."""
    from parcelpoint.plans.quality import address_key_ambiguity as _amb

    return _amb(_t(spark, path).address_sites)


def unit_direction_collisions(spark: SparkSession, path: str) -> DataFrame:
    """Sites whose unit reads as a direction, with the permits sharing their key."""
    from parcelpoint.plans.quality import unit_direction_collisions as _udc

    t = _t(spark, path)
    return _udc(t.address_sites, t.permits)


# --- second-chance matching ------------------------------------------------


def normalized_address_points(spark: SparkSession, path: str) -> DataFrame:
    """Second-chance matches on keys that ignore case and spacing."""
    from parcelpoint.plans.matching import normalized_address_points as _n

    return _n(_t(spark, path))


def fuzzy_address_match(spark: SparkSession, path: str) -> DataFrame:
    """Matches to sites whose street is spelled at most two edits differently."""
    from parcelpoint.plans.matching import fuzzy_address_match as _f

    return _f(_t(spark, path))


def geocode_cascade(spark: SparkSession, path: str) -> DataFrame:
    """Every candidate at the first usable point that any match method finds."""
    from parcelpoint.plans.matching import geocode_cascade as _gc

    return _gc(_t(spark, path))


def fallback_accuracy(spark: SparkSession, path: str) -> DataFrame:
    """How far parcel centroids and positions between neighbouring houses lie from known address points."""
    from parcelpoint.plans.accuracy import fallback_accuracy as _fa

    return _fa(_t(spark, path))


def street_interpolation(spark: SparkSession, path: str) -> DataFrame:
    """Positions interpolated between neighbouring house numbers."""
    from parcelpoint.plans.matching import street_interpolation as _si

    return _si(_t(spark, path))


def street_position_model(spark: SparkSession, path: str) -> DataFrame:
    """Positions from a per-street line fitted to house numbers."""
    from parcelpoint.plans.matching import street_position_model as _spm

    return _spm(_t(spark, path))


# --- streaming -------------------------------------------------------------


def incremental_geocode(spark: SparkSession, path: str) -> DataFrame:
    """Streaming geocoding of arriving permit rows; returns the updates."""
    from parcelpoint.streaming.incremental import incremental_geocode as _inc

    source = f"{path.rstrip('/')}/permits.parquet"
    return _inc(
        _t(spark, path), source, _stream_folder(spark, "incremental_geocode", source, schemas.PERMITS), rejects_path=_log_table(spark, "rejects")
    )


def streaming_passed_finals(spark: SparkSession, path: str) -> DataFrame:
    """Passed final inspection counts maintained over an inspection stream."""
    from parcelpoint.streaming.inspections import streaming_passed_finals as _spf

    source = f"{path.rstrip('/')}/inspections.parquet"
    return _spf(spark, source, _t(spark, path).inspection_codes, _stream_folder(spark, "streaming_passed_finals", source, schemas.INSPECTIONS))


def daily_inspection_counts(spark: SparkSession, path: str) -> DataFrame:
    """Daily request and pass counts over an inspection stream."""
    from parcelpoint.streaming.inspections import daily_inspection_counts as _daily

    source = f"{path.rstrip('/')}/inspections.parquet"
    return _daily(spark, source, _stream_folder(spark, "daily_inspection_counts", source, schemas.INSPECTIONS))


def streaming_write_back(spark: SparkSession, path: str) -> DataFrame:
    """The permits of the first snapshot, kept current from the stream of past results."""
    from parcelpoint.streaming.write_back import streaming_write_back as _swb

    source, rows = f"{path.rstrip('/')}/pass_results.parquet", _snapshots(spark, path)
    first = rows.join(F.broadcast(rows.agg(F.min("run_ts").alias("run_ts"))), "run_ts").select(*schemas.PERMIT_COLUMNS)
    return _swb(first, source, _stream_folder(spark, "streaming_write_back", source, schemas.PLACED_RESULTS))
