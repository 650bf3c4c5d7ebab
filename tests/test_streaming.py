"""Streams equal their batch forms, whatever the micro-batch split, also after a restart."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from parcelpoint import jobs, schemas
from parcelpoint.operators.inspections import passed_final_counts
from parcelpoint.plans import geocode as geo
from parcelpoint.sinks.writeback import stage_updates
from parcelpoint.session import run_folder
from parcelpoint.sources.tables import SchemaMismatch, load_tables, read_table
from parcelpoint.streaming import daily_inspection_counts, incremental_geocode, streaming_passed_finals, streaming_write_back
from parcelpoint.streaming.common import latest_per_key, write_batch


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files so the stream sees several micro-batches."""
    df.repartition(parts).write.mode("append").parquet(folder)


def test_incremental_equals_batch_with_restart(spark, odd):
    t = load_tables(spark, odd)
    src = run_folder(spark, "permit_stream")
    permits = t.permits
    _split(permits.where(F.col("base_id") % 2 == 0), src, 3)
    out = run_folder(spark, "incremental")
    first = incremental_geocode(t, src, out, max_files_per_trigger=1)
    _split(permits.where(F.col("base_id") % 2 == 1), src, 2)
    _split(permits.where(F.col("base_id") % 5 == 0), src, 1)
    final = incremental_geocode(t, src, out, max_files_per_trigger=1)
    want = stage_updates(geo.resolution(t))
    assert first.count() < final.count()
    assert diff_rows([tuple(r) for r in final.collect()], [tuple(r) for r in want.collect()]) is None


def test_passed_finals_stream_equals_batch(spark, odd):
    t = load_tables(spark, odd)
    src = run_folder(spark, "inspection_stream")
    _split(t.inspections, src, 4)
    out = run_folder(spark, "finals_stream")
    streaming_passed_finals(spark, src, t.inspection_codes, out, max_files_per_trigger=2)
    got = streaming_passed_finals(spark, src, t.inspection_codes, out, max_files_per_trigger=2)
    want = passed_final_counts(t.inspections, t.inspection_codes)
    assert diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None


def test_daily_counts_stream(spark, odd):
    t = load_tables(spark, odd)
    src = run_folder(spark, "daily_stream")
    _split(t.inspections, src, 3)
    got = daily_inspection_counts(spark, src, run_folder(spark, "daily_out"), max_files_per_trigger=1)
    want = (
        t.inspections.where(F.col("requested_at").isNotNull())
        .groupBy(F.to_date("requested_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("result").isin("A", "P"), 1)).alias("passes"))
    )
    assert diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None


def test_restart_after_a_lost_commit_record(spark, odd):
    t = load_tables(spark, odd)
    src, out = run_folder(spark, "lost_commit_stream"), run_folder(spark, "lost_commit")
    _split(t.inspections, src, 3)
    streaming_passed_finals(spark, src, t.inspection_codes, out, max_files_per_trigger=1)
    commits = Path(out, "_checkpoint", "commits")
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)
    got = streaming_passed_finals(spark, src, t.inspection_codes, out, max_files_per_trigger=1)
    want = passed_final_counts(t.inspections, t.inspection_codes)
    assert diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None


def test_replaced_and_new_files_are_noticed(spark, small, tmp_path):
    table = tmp_path / "inspections.parquet"
    rows = read_table(spark, small, "inspections").where("requested_at is not null")
    table.mkdir()

    def put(n, name):
        """Write ``n`` requests as one file of the table, over an earlier one of that name."""
        folder = tmp_path / f"{n}_{name}"
        rows.limit(n).coalesce(1).write.parquet(str(folder))
        shutil.copy(next(folder.glob("*.parquet")), table / name)

    counted = lambda: sum(r.requests for r in jobs.daily_inspection_counts(spark, str(tmp_path)).collect())
    put(30, "a.parquet")
    assert counted() == counted() == 30
    put(12, "b.parquet")
    assert counted() == 42  # a new file is added
    put(7, "a.parquet")
    assert counted() == 19  # a replaced one counts with its new content only


@pytest.mark.parametrize("job, table, column", [
    ("daily_inspection_counts", "inspections", "result"), ("streaming_passed_finals", "inspections", "result"), ("incremental_geocode", "permits", "zip"),
])
def test_missing_column_stops_the_stream(spark, small, tmp_path, job, table, column):
    for name in schemas.TABLES:
        rows = read_table(spark, small, name)
        (rows.drop(column) if name == table else rows).write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(SchemaMismatch, match=column):
        getattr(jobs, job)(spark, str(tmp_path)).collect()


def _written_back(permits, results):
    """The permits after taking the newest usable result of each, row by row."""
    newest = {}
    for r in results:
        if r["x"] and r["y"] is not None:
            newest[r["base_id"]] = max(newest.get(r["base_id"], r), r, key=lambda r: (r["run_ts"], r["result_id"]))
    same = {"x": "x", "y": "y", "address_x": "address_x", "address_y": "address_y", "parcel_x": "parcel_x", "parcel_y": "parcel_y"}
    taken = {**same, "geocoded_parcel": "parcel_no", "geocoded_address": "lookup_key", "geocoded_at": "run_ts"}
    out = []
    for p in permits:
        u = newest.get(p["base_id"])
        if u and (p["geocoded_at"] is None or p["geocoded_at"] <= u["run_ts"]):
            p = {**p, **{c: u[name] for c, name in taken.items()}}
        out.append(tuple(p[c] for c in schemas.PERMIT_COLUMNS))
    return out


def test_write_back_of_late_and_repeated_results(spark, odd):
    results = spark.read.schema(schemas.PLACED_RESULTS).parquet(f"{odd}/pass_results.parquet")
    snapshots = spark.read.schema(schemas.PERMIT_HISTORY).parquet(f"{odd}/permit_snapshots.parquet")
    first = snapshots.agg(F.min("run_ts")).first()[0]
    permits = snapshots.where(F.col("run_ts") == first).select(*schemas.PERMIT_COLUMNS)
    want = _written_back([r.asDict() for r in permits.collect()], [r.asDict() for r in results.collect()])
    source, out = run_folder(spark, "result_stream"), run_folder(spark, "write_back")
    _split(results.where("result_id % 3 != 0").orderBy(F.desc("run_ts")), source, 3)
    early = streaming_write_back(permits, source, out, max_files_per_trigger=1)
    assert early.count() == len(want)
    _split(results.where("result_id % 3 = 0 or result_id % 5 = 0"), source, 2)
    late = streaming_write_back(permits, source, out, max_files_per_trigger=1)
    assert diff_rows([tuple(r) for r in late.collect()], want) is None
    assert diff_rows([tuple(r) for r in jobs.streaming_write_back(spark, odd).collect()], want) is None


def test_newest_values_are_merged_from_time_to_time(spark):
    folder, schema = run_folder(spark, "values"), spark.createDataFrame([], "k string, v long").schema
    newest = lambda: {tuple(r) for r in latest_per_key(spark, folder, ["k"], schema, merge_after=3).collect()}
    assert newest() == set()
    for batch, rows in enumerate([[("a", 9), ("b", 1)], [("a", 2)], [("c", 5)], [("a", 1), ("d", 4)], [("b", None)]]):
        write_batch(spark.createDataFrame(rows, schema), folder, batch)
        if batch == 2:
            assert newest() == newest() == {("a", 2), ("b", 1), ("c", 5)}
            assert [p.name for p in Path(folder, "merged").iterdir()] == ["batch_id=2"]
    assert newest() == {("a", 1), ("b", None), ("c", 5), ("d", 4)}
