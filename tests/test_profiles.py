"""Approximate profiles within their bounds, and plan shapes of the core queries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parcelpoint import jobs, schemas
from parcelpoint.functions.keys import permit_key
from parcelpoint.plans import matching as M
from parcelpoint.plans.quality import approx_distinct_keys, heavy_parcel_numbers
from parcelpoint.sources.tables import TableSet, load_tables


def test_approx_distinct_keys_within_five_percent(spark, data_root):
    permits = load_tables(spark, f"{data_root}/sf0.1").permits
    exact = {r.city: r.n for r in permits.groupBy("city").agg(F.count_distinct(permit_key()).alias("n")).collect()}
    got = {r.city: r.approx_keys for r in approx_distinct_keys(permits).collect()}
    assert got.keys() == exact.keys()
    for city, n in exact.items():
        assert abs(got[city] - n) <= 0.05 * n, city


def test_heavy_parcel_numbers_thresholds(spark, odd):
    permits = load_tables(spark, odd).permits
    blank = F.coalesce(F.length(F.trim("parcel_no")) > 0, F.lit(False))
    total = permits.where(blank).count()
    counts = {r.parcel_no: r["count"] for r in permits.where(blank).groupBy("parcel_no").count().collect()}
    got = {r.parcel_no: r.approx_n for r in heavy_parcel_numbers(permits).collect()}
    for pno, n in counts.items():
        if n >= 0.006 * total:
            assert pno in got
        if n < 0.004 * total:
            assert pno not in got
    for pno, n in got.items():
        assert abs(n - counts[pno]) <= 0.001 * total


def test_fuzzy_match_on_made_up_rows(spark):
    # Made-up permit and address rows for the test.
    issued = dt.datetime(2016, 5, 1)
    permits = spark.createDataFrame(
        [(1, "12", None, "MAPLE AVE", None, "ELM", "32001", "P1") + (None,) * 9,
         (2, "14", None, "MAPEL AVE", None, "elm", "32001", "P1") + (None,) * 9,
         (3, "16", None, "MAPLE AVE", None, "ELM", "32001", "P1") + (None,) * 9],
        schemas.PERMITS,
    )
    sites = spark.createDataFrame(
        [(10, 12, None, None, "MAPLE AVE", None, "ELM", "32001", 1.0, 2.0),
         (11, 14, None, None, "MAPLE AVE", None, "ELM", "32001", 3.0, 4.0),
         (12, 14, None, None, "MAPLEE AVE", None, "ELM", "32001", 5.0, 6.0),
         (9, 14, None, None, "MAPL AVE", None, "ELM", "32001", 5.0, 6.0),
         (13, 14, "2", None, "MAPEL AVE", None, "ELM", "32001", 7.0, 8.0),
         (14, 16, None, None, "OAK ST", None, "ELM", "32001", 7.0, 8.0)],
        schemas.ADDRESS_SITES,
    )
    t = TableSet.of(
        spark,
        permits=permits,
        address_sites=sites,
        master_permits=spark.createDataFrame([(i, None, None, None) for i in (1, 2, 3)], schemas.MASTER_PERMITS),
        assoc_permits=spark.createDataFrame([(i, f"A{i}", issued, None) for i in (1, 2, 3)], schemas.ASSOC_PERMITS),
        inspections=spark.createDataFrame([], schemas.INSPECTIONS),
        inspection_codes=spark.createDataFrame([], schemas.INSPECTION_CODES),
        parcel_shapes=spark.createDataFrame([], schemas.PARCEL_SHAPES),
    )
    assert [r.base_id for r in M.normalized_address_points(t).collect()] == []
    got = {r.base_id: (r.object_id, r.distance) for r in M.fuzzy_address_match(t).collect()}
    # MAPL AVE is one edit away and wins over the two-edit spellings; OAK ST is too far.
    assert got == {2: (9, 1)}


PLAN_QUERIES = ["geocode_candidates", "geocode_permits", "parcel_points", "address_points", "project_eligibility"]


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_plans_stay_in_the_jvm(spark, small, name):
    plan = getattr(jobs, name)(spark, small)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scans_prune_columns(spark, small):
    plan = jobs.geocode_candidates(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<base_id:bigint,issue_date:timestamp_ntz,co_date:timestamp_ntz,void_date:timestamp_ntz>" in plan
    assert "description" not in plan.split("inspection_codes")[-1].split("ReadSchema")[1].split("\n")[0]
