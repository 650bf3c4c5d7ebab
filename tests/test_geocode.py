"""The flagship result against plain Python fed with JTS centroids, and the resolution rules."""

import pytest

import plain
from compare import diff_rows, duck_views
from jts import union_by_pin
from parcelpoint import jobs
from parcelpoint.operators import geometry as G
from parcelpoint.operators.resolve import choose
from parcelpoint.sources.tables import read_table


@pytest.fixture(scope="module")
def duck(spark, odd):
    """DuckDB over the odd tables, the flagship result as table g, and that of all eligible permits as table everyone."""
    shapes = read_table(spark, odd, "parcel_shapes")
    usable = [(r.pin, [[v.asDict() for v in rg] for rg in r.rings]) for r in G.usable_shapes(shapes).collect()]
    points = {pin: (cx, cy) for pin, (area, cx, cy, _) in union_by_pin(spark, usable).items() if area >= 1e-9}
    con = duck_views(odd)
    for name, stale_only in (("g", True), ("everyone", False)):
        con.execute(f"""CREATE TABLE {name} (base_id BIGINT, lookup_key VARCHAR, parcel_no VARCHAR, address_x DOUBLE, address_y DOUBLE,
            parcel_x DOUBLE, parcel_y DOUBLE, source VARCHAR, x INTEGER, y INTEGER, rejected BOOLEAN)""")
        con.executemany(f"INSERT INTO {name} VALUES (" + ", ".join("?" * 11) + ")", plain.resolved(con, points, stale_only))
    return con


def test_geocode_permits(spark, odd, duck):
    want = duck.execute("SELECT * FROM g").fetchall()
    got = [tuple(r) for r in jobs.geocode_permits(spark, odd).collect()]
    assert diff_rows(got, want, rel=1e-12, abs_=1e-6) is None


RESOLVED = "NOT rejected AND x <> 0"
DERIVED = {
    "resolved_only": f"SELECT base_id, x, y FROM g WHERE {RESOLVED}",
    "stage_updates": f"""SELECT base_id, parcel_no, lookup_key, CAST(x AS DOUBLE), CAST(y AS DOUBLE),
        address_x, address_y, parcel_x, parcel_y FROM g WHERE {RESOLVED}""",
    "stamp_updates": f"SELECT base_id, parcel_no, lookup_key, TIMESTAMP '2024-02-01 07:15:00' FROM g WHERE {RESOLVED}",
    "unresolved_report": """SELECT base_id, lookup_key, parcel_no,
        CASE WHEN rejected THEN 'rejected' WHEN source = 'none' THEN 'no_match' ELSE 'rounds_to_zero' END
        FROM g WHERE rejected OR x = 0""",
    "geocode_outcome_counts": """SELECT o.outcome, count(g.base_id) FROM (VALUES ('address'), ('parcel'),
        ('rounds_to_zero'), ('rejected'), ('no_match')) o(outcome)
        LEFT JOIN g ON o.outcome = CASE WHEN g.rejected THEN 'rejected' WHEN g.source = 'none' THEN 'no_match'
          WHEN g.x = 0 THEN 'rounds_to_zero' ELSE g.source END
        GROUP BY o.outcome""",
    "match_rate_by_zip": f"""SELECT p.zip, count(*), count(*) FILTER (WHERE g.source = 'address' AND {RESOLVED.replace('x', 'g.x').replace('rejected', 'g.rejected')}),
        count(*) FILTER (WHERE g.source = 'parcel' AND NOT g.rejected AND g.x <> 0),
        count(*) FILTER (WHERE g.rejected OR g.x = 0),
        count(*) FILTER (WHERE g.source = 'address' AND NOT g.rejected AND g.x <> 0) / count(*)
        FROM g JOIN permits p ON g.base_id = p.base_id GROUP BY p.zip""",
    "geocode_pass": f"""SELECT p.base_id, p.addr_number, p.pre_dir, p.street, p.post_dir, p.city, p.zip, p.parcel_no,
        coalesce(u.x, p.x), CASE WHEN u.base_id IS NULL THEN p.y ELSE u.y END,
        CASE WHEN u.base_id IS NULL THEN p.address_x ELSE u.address_x END,
        CASE WHEN u.base_id IS NULL THEN p.address_y ELSE u.address_y END,
        CASE WHEN u.base_id IS NULL THEN p.parcel_x ELSE u.parcel_x END,
        CASE WHEN u.base_id IS NULL THEN p.parcel_y ELSE u.parcel_y END,
        CASE WHEN u.base_id IS NULL THEN p.geocoded_at ELSE TIMESTAMP '2024-02-01 07:15:00' END,
        CASE WHEN u.base_id IS NULL THEN p.geocoded_parcel ELSE u.parcel_no END,
        CASE WHEN u.base_id IS NULL THEN p.geocoded_address ELSE u.lookup_key END
        FROM permits p LEFT JOIN (SELECT * FROM g WHERE {RESOLVED}) u ON p.base_id = u.base_id""",
    "regeocode_on_gis_change": """SELECT base_id, p.x, p.y, e.x, e.y, e.source FROM everyone e JOIN permits p USING (base_id)
        WHERE p.geocoded_at IS NOT NULL AND NOT e.rejected AND e.x <> 0
          AND (e.x IS DISTINCT FROM p.x OR e.y IS DISTINCT FROM p.y)""",
}
DERIVED["full_regeocode"] = DERIVED["geocode_pass"].replace("FROM g", "FROM everyone")


@pytest.mark.parametrize("name", sorted(DERIVED))
def test_derived_results_match_sql(spark, odd, duck, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, odd).collect()]
    want = duck.execute(DERIVED[name]).fetchall()
    assert diff_rows(got, want, rel=1e-12, abs_=1e-6) is None


def test_reject_log_rows(spark, odd, duck):
    got = sorted((r.base_id, r.error_source, r.application) for r in jobs.reject_log(spark, odd).collect())
    want = sorted((b, s, "permit_geocoder") for b, s in duck.execute("SELECT base_id, source FROM g WHERE rejected").fetchall())
    assert got == want


RES_SCHEMA = "base_id long, a_hit boolean, a_x double, a_y double, p_hit boolean, p_x double, p_y double"


def test_resolution_cases(spark):
    rows = [
        (1, True, 10.5, 11.5, True, 70.0, 80.0),
        (2, True, 0.0, 5.0, True, 70.0, 80.0),
        (3, False, None, None, True, -2.5, 0.0),
        (4, True, 0.25, 9.0, True, 70.0, 80.0),
        (5, False, None, None, False, None, None),
        (6, True, 10.0, None, True, 70.0, 80.0),
        (7, True, 3e9, 1.0, False, None, None),
    ]
    got = {r.base_id: r for r in choose(spark.createDataFrame(rows, RES_SCHEMA)).collect()}
    assert (got[1].source, got[1].x, got[1].y, got[1].resolved) == ("address", 10, 12, True)
    assert (got[2].source, got[2].x, got[2].y, got[2].address_y) == ("parcel", 70, 80, 5.0)
    assert (got[3].x, got[3].y, got[3].resolved) == (-2, 0, True)
    assert (got[4].source, got[4].x, got[4].y, got[4].resolved) == ("address", 0, 9, False)
    assert (got[5].source, got[5].x, got[5].y, got[5].rejected, got[5].resolved) == ("none", 0, 0, False, False)
    assert (got[6].rejected, got[6].x, got[6].y, got[6].address_y) == (True, None, None, 0.0)
    assert (got[7].rejected, got[7].x) == (True, None)


def test_result_ignores_row_order_and_partitioning(spark, odd):
    from parcelpoint.plans.geocode import geocode_permits
    from parcelpoint.sources.tables import load_tables

    t = load_tables(spark, odd)
    shuffled = t.replace(
        permits=t.permits.repartition(7).orderBy("street"),
        inspections=t.inspections.repartition(5, "result"),
        parcel_shapes=t.parcel_shapes.repartition(3).sortWithinPartitions("shape_id", ascending=False),
        address_sites=t.address_sites.repartition(6, "zip"),
    )
    a = [tuple(r) for r in geocode_permits(t).collect()]
    b = [tuple(r) for r in geocode_permits(shuffled).collect()]
    assert diff_rows(a, b, rel=1e-12, abs_=1e-9) is None
