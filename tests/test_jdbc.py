"""Round trips through an in-memory embedded Derby database (no server, no port)."""

import uuid

import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from parcelpoint import schemas
from parcelpoint.sources import jdbc_append, jdbc_scan, parameterized_scan, read_table
from parcelpoint.sources.tables import SchemaMismatch

DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


@pytest.fixture(scope="module")
def db(spark, small):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    for name in ("permits", "inspections"):
        read_table(spark, small, name).write.format("jdbc").options(url=url, dbtable=name, **DRIVER).save()
    return url


def test_partitioned_scan_round_trip(spark, small, db):
    got = jdbc_scan(spark, db, "permits", schemas.PERMITS, "base_id", 4, options=DRIVER)
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in schemas.PERMITS]
    assert got.rdd.getNumPartitions() == 4
    want = read_table(spark, small, "permits")
    assert diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None


def test_bound_parameters_reach_the_database(spark, small, db):
    insp = jdbc_scan(spark, db, "inspections", schemas.INSPECTIONS, options=DRIVER)
    got = parameterized_scan(spark, insp, "2015-01-01 00:00:00", "2016-01-01 00:00:00")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "JDBCRelation(inspections)" in plan
    assert "GreaterThanOrEqual(requested_at,2015-01-01T00:00)" in plan and "LessThan(requeste" in plan
    want = parameterized_scan(spark, read_table(spark, small, "inspections"), "2015-01-01", "2016-01-01")
    assert diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None


def test_missing_column_fails(spark, db):
    with pytest.raises(SchemaMismatch, match="is_final"):
        jdbc_scan(spark, db, "inspections", schemas.INSPECTION_CODES, options=DRIVER)


def test_append_updates(spark, db):
    u = spark.createDataFrame([(1, "P", "K", 1.0, 2.0, 1.0, 2.0, 0.0, 0.0)], schemas.UPDATES)
    jdbc_append(u, db, "updates_stage", DRIVER)
    jdbc_append(u.withColumn("base_id", F.lit(2).cast("long")), db, "updates_stage", DRIVER)
    back = jdbc_scan(spark, db, "updates_stage", schemas.UPDATES, options=DRIVER)
    assert sorted(r.base_id for r in back.collect()) == [1, 2]
