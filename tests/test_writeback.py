"""Write-back laws: same rows, untouched non-matches, idempotent passes, logged rejects."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from parcelpoint import schemas
from parcelpoint.plans import geocode as geo
from parcelpoint.session import run_folder
from parcelpoint.sinks.attempts import OtherRun, read_once
from parcelpoint.sinks.writeback import DuplicateUpdates, apply_updates
from parcelpoint.sources.tables import load_tables


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_apply_updates_merges_by_match_flag(spark, small):
    permits = load_tables(spark, small).permits
    ids = [r.base_id for r in permits.select("base_id").orderBy("base_id").limit(2).collect()]
    updates = spark.createDataFrame(
        [(ids[0], "PX", "KEY", 5.0, 6.0, 5.0, 6.0, None, None), (-1, "NO", "NO", 1.0, 1.0, 1.0, 1.0, 0.0, 0.0)],
        schemas.UPDATES,
    )
    out = apply_updates(permits, updates, "2024-02-01 07:15:00")
    assert out.count() == permits.count()
    hit = out.where(F.col("base_id") == ids[0]).first()
    assert (hit.x, hit.y, hit.parcel_x, hit.geocoded_parcel, hit.geocoded_address) == (5, 6, None, "PX", "KEY")
    assert str(hit.geocoded_at) == "2024-02-01 07:15:00"
    rest = out.where(F.col("base_id") != ids[0])
    assert diff_rows(_rows(rest), _rows(permits.where(F.col("base_id") != ids[0]))) is None


def test_duplicate_updates_fail(spark, small):
    permits = load_tables(spark, small).permits
    u = spark.createDataFrame([(1, "P", "K", 1.0, 1.0, 1.0, 1.0, 0.0, 0.0)] * 2, schemas.UPDATES)
    with pytest.raises(DuplicateUpdates):
        apply_updates(permits, u)


def test_second_pass_changes_nothing(spark, odd):
    t = load_tables(spark, odd)
    first = geo.geocode_pass(t, run_folder(spark, "pass_one"), "2024-02-01 07:15:00")
    assert first.count() == t.permits.count()
    second = geo.geocode_pass(t.replace(permits=first), run_folder(spark, "pass_two"), "2024-02-01 07:15:00")
    assert diff_rows(_rows(second), _rows(first)) is None


def test_pass_outputs(spark, odd):
    t = load_tables(spark, odd)
    out = run_folder(spark, "pass_outputs")
    result = geo.run_pass(t, out, f"{out}/rejects", "2024-02-01 07:15:00")
    res = geo.resolution(t)
    updates = spark.read.parquet(result.updates)
    assert updates.count() == res.where("resolved").count()
    assert updates.select("base_id").distinct().count() == updates.count()
    rejects = spark.read.parquet(result.rejects)
    assert sorted(r.base_id for r in rejects.collect()) == sorted(r.base_id for r in res.where("rejected").collect())
    assert {r.error_message for r in rejects.collect()} <= {"null_y", "out_of_range"}


def test_batched_drain_records_passes(spark, odd):
    t = load_tables(spark, odd)
    out = run_folder(spark, "drain")
    snap = geo.batched_drain(t, out, batch_size=100, max_passes=3, run_ts="2024-02-01 07:15:00")
    assert snap.count() == t.permits.count()
    passes = sorted(tuple(r) for r in read_once(spark, f"{out}/passes").select("pass", "candidates").collect())
    assert [p for p, _ in passes] == [1, 2, 3] and all(n == 100 for _, n in passes)
    updated = snap.where(F.col("geocoded_at") == F.lit("2024-02-01 07:15:00").cast("timestamp_ntz")).count()
    assert 0 < updated <= 300


def test_rerun_in_same_folder_resumes_without_duplicates(spark, odd):
    t = load_tables(spark, odd)
    out = run_folder(spark, "resume")
    first = geo.run_pass(t, out, f"{out}/rejects", "2024-02-01 07:15:00")
    snap1 = _rows(spark.read.parquet(first.snapshot))
    rejects1 = spark.read.parquet(first.rejects).count()
    second = geo.run_pass(t, out, f"{out}/rejects", "2024-02-01 07:15:00")
    assert diff_rows(_rows(spark.read.parquet(second.snapshot)), snap1) is None
    assert spark.read.parquet(second.rejects).count() == rejects1
    geo.run_pass(t, out, f"{out}/rejects")  # takes the run time of the first attempt
    for other in ({"run_ts": "2024-02-02 07:15:00"}, {"batch_size": 10}):
        with pytest.raises(OtherRun):
            geo.run_pass(t, out, f"{out}/rejects", **other)
    with pytest.raises(OtherRun, match="inputs"):
        geo.run_pass(t.replace(permits=spark.read.parquet(first.snapshot)), out, f"{out}/rejects")


def test_write_once_keeps_the_first_completed_attempt(spark):
    from parcelpoint.sinks.attempts import write_once

    folder = run_folder(spark, "once")
    first = write_once(spark.range(3), folder)
    again = write_once(spark.range(10), folder)
    assert first == again and read_once(spark, folder).count() == 3


def test_rerun_over_replaced_tables_fails(spark, small, tmp_path):
    for name in schemas.TABLES:
        shutil.copyfile(f"{small}/{name}.parquet", tmp_path / f"{name}.parquet")  # not its mode, which may be read-only
    geo.geocode_pass(load_tables(spark, str(tmp_path)), f"{tmp_path}/run", "2024-02-01 07:15:00")
    shutil.copyfile(f"{small}/permits.parquet", tmp_path / "permits.parquet")
    os.utime(tmp_path / "permits.parquet", (1, 1))  # another file of the same name
    with pytest.raises(OtherRun, match="inputs"):
        geo.geocode_pass(load_tables(spark, str(tmp_path)), f"{tmp_path}/run", "2024-02-01 07:15:00")
