"""Typed and bound-parameter scans."""

import pytest
from pyspark.sql import functions as F

from parcelpoint import schemas
from parcelpoint.session import run_folder
from parcelpoint.sources.tables import SchemaMismatch, parameterized_scan, read_table, typed_scan


def test_typed_scan_drops_extras_and_keeps_rows(spark, small):
    src = read_table(spark, small, "permits")
    path = run_folder(spark, "typed_extra")
    src.withColumn("extra", F.lit(1)).write.parquet(path)
    out = typed_scan(spark, path, schemas.PERMITS)
    assert out.schema == schemas.PERMITS
    assert out.count() == src.count()


def test_typed_scan_fails_on_missing_or_mistyped(spark, small):
    src = read_table(spark, small, "permits")
    missing = run_folder(spark, "typed_missing")
    src.drop("zip").write.parquet(missing)
    with pytest.raises(SchemaMismatch, match="zip"):
        typed_scan(spark, missing, schemas.PERMITS)
    mistyped = run_folder(spark, "typed_mistyped")
    src.withColumn("x", F.col("x").cast("string")).write.parquet(mistyped)
    with pytest.raises(SchemaMismatch, match="'x'"):
        typed_scan(spark, mistyped, schemas.PERMITS)


def test_typed_scan_checks_every_file(spark, small):
    src = read_table(spark, small, "permits")
    for changed, named in ((src.drop("zip"), "zip"), (src.withColumn("x", F.col("x").cast("string")), "'x'")):
        folder = run_folder(spark, "typed_mixed")
        src.coalesce(1).write.parquet(folder)
        changed.coalesce(1).write.mode("append").parquet(folder)
        with pytest.raises(SchemaMismatch, match=named):
            typed_scan(spark, folder, schemas.PERMITS)
    whole = run_folder(spark, "typed_whole")
    src.repartition(3).write.parquet(whole)
    assert typed_scan(spark, whole, schemas.PERMITS).count() == src.count()


def test_parameterized_scan_binds_values(spark, small):
    insp = read_table(spark, small, "inspections")
    got = parameterized_scan(spark, insp, "2015-01-01 00:00:00", "2016-01-01 00:00:00")
    want = insp.where((F.col("requested_at") >= "2015-01-01") & (F.col("requested_at") < "2016-01-01"))
    assert got.count() == want.count()
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(requested_at), GreaterThanOrEqual(requested_at" in plan
    with pytest.raises(ValueError):
        parameterized_scan(spark, insp, "2015-01-01' OR '1'='1", "2016-01-01")


def test_time_limit_cancels_long_jobs(spark):
    import time

    from parcelpoint.session import time_limit

    start = time.time()
    with pytest.raises(Exception):
        with time_limit(spark, 1.0):
            spark.range(0, 20_000_000_000, numPartitions=4).selectExpr("sum(id * id % 7)").collect()
    assert time.time() - start < 60
    assert spark.range(10).count() == 10


def test_time_limit_stops_jobs_that_start_late(spark):
    import time

    from parcelpoint.session import time_limit

    start = time.time()
    with pytest.raises(Exception):
        with time_limit(spark, 0.2):
            time.sleep(0.5)
            spark.range(0, 20_000_000_000, numPartitions=4).selectExpr("sum(id * id % 7)").collect()
    assert time.time() - start < 60
    with pytest.raises(TimeoutError):
        with time_limit(spark, 0.1):
            time.sleep(0.3)
