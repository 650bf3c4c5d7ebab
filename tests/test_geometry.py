"""Union area and centroid: worked cases, invariances and a JTS cross-check."""

import math

import pytest

from jts import covers, union_by_pin
from parcelpoint import schemas
from parcelpoint.operators import geometry as G
from parcelpoint.plans.quality import validate_parcel_shapes
from parcelpoint.sources.tables import read_table


def box(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def ring(pts):
    return [{"x": float(a), "y": float(b)} for a, b in pts]


def shapes_df(spark, cases):
    rows, sid = [], 0
    for pin, polys in cases.items():
        for poly in polys:
            sid += 1
            rows.append((pin, sid, None if poly is None else [None if r is None else ring(r) for r in poly]))
    return spark.createDataFrame(rows, schemas.PARCEL_SHAPES)


GOLDEN = {
    "triangle": ([[[(0, 0), (6, 0), (0, 3), (0, 0)]]], 9, 2, 1),
    "disjoint": ([[box(0, 0, 2, 2)], [box(10, 0, 14, 4)]], 20, 9.8, 1.8),
    "shared_edge": ([[box(0, 0, 2, 2)], [box(2, 0, 6, 2)]], 12, 3, 1),
    "overlap": ([[box(0, 0, 4, 4)], [box(2, 0, 8, 2)]], 24, 10 / 3, 5 / 3),
    "crossing": ([[[(0, 0), (4, 0), (0, 4), (0, 0)]], [[(0, 0), (4, 0), (4, 4), (0, 0)]]], 12, 2, 14 / 9),
    "hole": ([[box(0, 0, 10, 10), box(1, 1, 5, 5)]], 84, 113 / 21, 113 / 21),
    "u_shape": ([[[(0, 0), (6, 0), (6, 6), (5, 6), (5, 1), (1, 1), (1, 6), (0, 6), (0, 0)]]], 16, 3, 2.375),
}


@pytest.fixture(scope="module")
def golden(spark):
    df = shapes_df(spark, {k: v[0] for k, v in GOLDEN.items()})
    return {r.pin: r for r in G.union_moments(df).collect()}, df


@pytest.mark.parametrize("pin", sorted(GOLDEN))
def test_golden_union(golden, pin):
    got, _ = golden
    _, area, x, y = GOLDEN[pin]
    r = got[pin]
    assert math.isclose(r.area, area, rel_tol=1e-12)
    assert math.isclose(r.x, x, rel_tol=1e-12) and math.isclose(r.y, y, rel_tol=1e-12)


def test_centroid_outside(golden):
    _, df = golden
    assert {r.pin for r in G.centroid_outside_parcel(df).collect()} == {"disjoint", "u_shape"}


def test_overlap_area(golden):
    _, df = golden
    got = {r.pin: r for r in G.parcel_overlap_area(df).collect()}
    assert set(got) == {"disjoint", "shared_edge", "overlap", "crossing"}
    assert got["overlap"].sum_area == 28 and got["overlap"].overlap_area == 4
    assert got["shared_edge"].overlap_area == 0


def test_copies_winding_and_translation(spark):
    base = [box(0, 0, 4, 4)], [box(2, 0, 8, 2)], [[(1, 1), (7, 3), (3, 5), (1, 1)]]
    shifted = [[[(x + 1000.5, y - 250.25) for x, y in r] for r in p] for p in base]
    reversed_copy = [[list(reversed(r)) for r in p] for p in base] + [base[0], base[2]]
    df = shapes_df(spark, {"base": list(base), "shifted": shifted, "copies": reversed_copy})
    got = {r.pin: r for r in G.union_moments(df).collect()}
    b, s, c = got["base"], got["shifted"], got["copies"]
    assert math.isclose(b.area, s.area, rel_tol=1e-9) and math.isclose(b.area, c.area, rel_tol=1e-12)
    assert math.isclose(s.x - b.x, 1000.5, rel_tol=1e-9) and math.isclose(s.y - b.y, -250.25, rel_tol=1e-9)
    assert math.isclose(c.x, b.x, rel_tol=1e-12) and math.isclose(c.y, b.y, rel_tol=1e-12)
    assert c.pieces == 5


def test_unusable_rows_and_zero_area(spark):
    df = shapes_df(
        spark,
        {
            "open": [[[(0, 0), (1, 0), (1, 1), (0, 1)]], [box(0, 0, 1, 1)]],
            "flat": [[[(0, 0), (5, 0), (9, 0), (0, 0)]]],
            "nulls": [None, [[(0, 0), (1, 0), (1, 1), (0, 0)], None]],
        },
    )
    got = {r.pin: r for r in G.union_moments(df).collect()}
    assert got["open"].pieces == 1 and got["open"].area == 1
    assert got["flat"].area == 0 and got["flat"].x is None
    assert "nulls" not in got
    issues = {r.shape_id: r.issues for r in validate_parcel_shapes(df).collect()}
    assert issues == {1: ["open_ring"], 3: ["zero_area"], 4: ["null_rings"], 5: ["null_coordinate"]}


def test_hot_parcel_split_across_buckets(spark, monkeypatch):
    """A parcel with many overlapping pieces gives the same union when its sweep is cut into buckets."""
    pieces = [[box(i * 3, (i % 5) * 2, i * 3 + 5, (i % 5) * 2 + 4)] for i in range(60)]
    df = shapes_df(spark, {"hot": pieces})
    whole = G.union_moments(df).collect()[0]
    monkeypatch.setattr(G, "VERTICES_PER_BUCKET", 8)
    split = G.union_moments(df).collect()[0]
    assert math.isclose(whole.area, split.area, rel_tol=1e-12)
    assert math.isclose(whole.x, split.x, rel_tol=1e-12) and math.isclose(whole.y, split.y, rel_tol=1e-12)


def test_matches_jts_on_tables(spark, odd):
    shapes = read_table(spark, odd, "parcel_shapes")
    usable = [(r.pin, [[v.asDict() for v in rg] for rg in r.rings]) for r in G.usable_shapes(shapes).collect()]
    ref = union_by_pin(spark, usable)
    got = {r.pin: r for r in G.union_moments(shapes).collect()}
    assert set(got) == set(ref)
    for pin, (area, cx, cy, _) in ref.items():
        assert math.isclose(got[pin].area, area, rel_tol=1e-7, abs_tol=1e-6), pin
        if got[pin].x is not None:
            assert abs(got[pin].x - cx) < 1e-6 and abs(got[pin].y - cy) < 1e-6, pin
    outside = {r.pin for r in G.centroid_outside_parcel(shapes).collect()}
    for pin, r in got.items():
        if r.x is not None:
            assert (pin in outside) == (not covers(spark, ref[pin][3], r.x, r.y)), pin


def test_extent_ignores_unusable_rows(spark):
    df = shapes_df(spark, {"p": [[box(0, 0, 2, 2)], [[(100, 100), (101, 100), (101, 101)]]]})
    r = G.parcel_extent(df).collect()[0]
    assert (r.min_x, r.min_y, r.max_x, r.max_y) == (0, 0, 2, 2)


def test_interior_points(golden, spark, odd):
    _, df = golden
    got = {r.pin: r for r in G.parcel_interior_points(df).collect()}
    assert set(got) == set(GOLDEN)
    assert (got["u_shape"].source, got["u_shape"].x, got["u_shape"].y) in {("interior", 0.5, 3.0), ("interior", 5.5, 3.0)}
    assert (got["disjoint"].source, got["disjoint"].x, got["disjoint"].y) == ("interior", 12.0, 2.0)
    assert got["triangle"].source == "centroid" and (got["triangle"].x, got["triangle"].y) == (2.0, 1.0)
    shapes = read_table(spark, odd, "parcel_shapes")
    usable = [(r.pin, [[v.asDict() for v in rg] for rg in r.rings]) for r in G.usable_shapes(shapes).collect()]
    ref = union_by_pin(spark, usable)
    points = G.parcel_interior_points(shapes).collect()
    assert len(points) == sum(1 for a, *_ in ref.values() if a >= 1e-9)
    for r in points:
        assert covers(spark, ref[r.pin][3], r.x, r.y), r.pin


def _ring_area(r):
    return abs(sum(r[i]["x"] * r[i + 1]["y"] - r[i + 1]["x"] * r[i]["y"] for i in range(len(r) - 1))) / 2


def _issues(row):
    pin, rings = row.pin, row.rings
    rings = None if rings is None else [None if r is None else [None if v is None else v.asDict() for v in r] for r in rings]
    out = set()
    if pin is None:
        out.add("null_pin")
    if not rings:
        out.add("null_rings")
        return sorted(out)
    if any(r is None or any(v is None or v["x"] is None or v["y"] is None for v in r) for r in rings):
        out.add("null_coordinate")
    if any(r is not None and len(r) < 4 for r in rings):
        out.add("short_ring")
    if any(r is not None and len(r) > 0 and r[0] != r[-1] for r in rings):
        out.add("open_ring")
    if not out - {"null_pin"}:
        area = _ring_area(rings[0]) - sum(_ring_area(r) for r in rings[1:])
        if area < 1e-9:
            out.add("zero_area")
    return sorted(out)


def test_shape_checks_extent_and_overlap_brute_force(spark, odd):
    shapes = read_table(spark, odd, "parcel_shapes")
    rows = shapes.collect()
    want_issues = {r.shape_id: _issues(r) for r in rows if _issues(r)}
    got_issues = {r.shape_id: r.issues for r in validate_parcel_shapes(shapes).collect()}
    assert got_issues == want_issues
    usable = [r for r in rows if r.pin is not None and r.rings and not _issues(r) or (r.pin is not None and _issues(r) == ["zero_area"])]
    ext, sums = {}, {}
    for r in usable:
        pts = [v for rg in r.rings for v in rg]
        e = ext.get(r.pin, (math.inf, math.inf, -math.inf, -math.inf))
        ext[r.pin] = (min(e[0], *(v.x for v in pts)), min(e[1], *(v.y for v in pts)),
                      max(e[2], *(v.x for v in pts)), max(e[3], *(v.y for v in pts)))
        rings = [[v.asDict() for v in rg] for rg in r.rings]
        sums[r.pin] = sums.get(r.pin, 0.0) + _ring_area(rings[0]) - sum(_ring_area(x) for x in rings[1:])
    got_ext = {r.pin: (r.min_x, r.min_y, r.max_x, r.max_y) for r in G.parcel_extent(shapes).collect()}
    assert got_ext == ext
    ref = union_by_pin(spark, [(r.pin, [[v.asDict() for v in rg] for rg in r.rings]) for r in usable])
    for r in G.parcel_overlap_area(shapes).collect():
        assert math.isclose(r.sum_area, sums[r.pin], rel_tol=1e-7)
        assert math.isclose(r.overlap_area, r.sum_area - ref[r.pin][0], rel_tol=1e-6, abs_tol=1e-6)


def _random_parcels(seed: int, n: int):
    """Random parcels of boxes, triangles and boxes with holes, overlapping, in either winding, with copies."""
    import random

    rnd = random.Random(seed)
    cases = {}
    for k in range(n):
        ox, oy = 400000 + rnd.uniform(0, 2e5), 2.0e6 + rnd.uniform(0, 2e5)
        polys = []
        for _ in range(rnd.randint(1, 6)):
            x0, y0 = ox + rnd.uniform(0, 300), oy + rnd.uniform(0, 300)
            w, h = rnd.uniform(5, 200), rnd.uniform(5, 200)
            kind = rnd.random()
            if kind < 0.5:
                poly = [box(x0, y0, x0 + w, y0 + h)]
            elif kind < 0.8:
                poly = [[(x0, y0), (x0 + w, y0 + rnd.uniform(-50, 50)), (x0 + rnd.uniform(0, w), y0 + h), (x0, y0)]]
            else:
                poly = [box(x0, y0, x0 + w, y0 + h), box(x0 + w * 0.25, y0 + h * 0.25, x0 + w * 0.5, y0 + h * 0.6)]
            poly = [list(reversed(r)) if rnd.random() < 0.5 else r for r in poly]
            polys.append(poly)
            if rnd.random() < 0.15:
                polys.append(poly)
        cases[f"R{k:04d}"] = polys
    return cases


def test_random_parcels_match_jts(spark):
    cases = _random_parcels(7, 200)
    df = shapes_df(spark, cases)
    got = {r.pin: r for r in G.union_moments(df).collect()}
    ref = union_by_pin(spark, [(pin, [ring(r) for r in poly]) for pin, polys in cases.items() for poly in polys])
    assert set(got) == set(ref)
    for pin, (area, cx, cy, _) in ref.items():
        assert math.isclose(got[pin].area, area, rel_tol=1e-9), pin
        assert abs(got[pin].x - cx) < 1e-6 and abs(got[pin].y - cy) < 1e-6, pin


def test_approximate_points_stay_within_their_tolerance(spark, golden, odd):
    far = {
        "sliver": [[box(1e6, 0, 1e6 + 100, 100)], [box(1e6 + 99.9, 0, 1e6 + 200, 50)]],  # hardly overlap
        "half": [[box(0, 0, 100, 100)], [box(50, 0, 300, 100)]],  # overlap a lot
        "copies": [[box(0, 0, 9, 9)], [box(0, 0, 9, 9)]],
        "flat": [[[(0, 0), (5, 0), (9, 0), (0, 0)]]],
    }
    for shapes in (golden[1], shapes_df(spark, far), read_table(spark, odd, "parcel_shapes")):
        exact = {r.pin: r for r in G.parcel_points(shapes).collect()}
        rows = G.approximate_points(shapes).collect()
        assert len(rows) == len(exact) and {r.pin for r in rows} == set(exact)
        for r in rows:
            assert abs(r.x - exact[r.pin].x) <= 0.5 and abs(r.y - exact[r.pin].y) <= 0.5, r.pin
