"""Site groups, map tiles and suggested repairs against plain Python over every row."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import plain
from compare import duck_views
from parcelpoint import jobs, schemas
from parcelpoint.operators.components import components
from parcelpoint.operators.locate import parcels_at
from parcelpoint.plans import repair
from parcelpoint.plans.activity import permit_map_tiles
from parcelpoint.plans.site_groups import site_groups
from parcelpoint.sources.tables import TableSet

PLACE = "base_id long, addr_number string, pre_dir string, street string, post_dir string, city string, zip string, parcel_no string"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck_views(path)


def found(spark, path, name):
    return {tuple(r) for r in getattr(jobs, name)(spark, path).collect()}


def sites(permits):
    """Each permit's site and its size, by union-find."""
    top, named = {p["base_id"]: p["base_id"] for p in permits}, defaultdict(list)

    def find(i):
        while top[i] != i:
            top[i] = top[top[i]]
            i = top[i]
        return i

    for p in permits:
        if (p["parcel_no"] or "").strip(" "):
            named["parcel", p["parcel_no"].strip(" ")].append(p["base_id"])
        if (p["addr_number"] or "").strip(" ") and (p["street"] or "").strip(" "):
            named["address", plain.permit_key(p)].append(p["base_id"])
    for first, *others in named.values():
        for other in others:
            a, b = sorted((find(first), find(other)))
            top[b] = a
    size = Counter(find(i) for i in top)
    return {(i, find(i), size[find(i)]) for i in top}


def test_site_groups(spark, case):
    path, con = case
    assert found(spark, path, "site_groups") == sites(plain.table(con, "permits"))


def test_site_groups_follow_long_chains_and_busy_parcels(spark):
    # Made-up permits: 400 in a chain of alternately shared parcels and addresses, 60 on one parcel, one alone.
    rows = [(i * 7 % 401, str(i // 2), None, "ELM ST", None, "X", None, f" P{(i + 1) // 2}") for i in range(1, 401)]
    rows += [(1000 + i, None, None, "ELM ST", None, "X", None, "SHARED ") for i in range(60)] + [(2000, " ", None, "OAK", None, None, None, " ")]
    permits = spark.createDataFrame(rows, PLACE)
    want = sites([dict(zip(permits.columns, r)) for r in rows])
    assert Counter(size for _, _, size in want) == {400: 400, 60: 60, 1: 1}
    assert {tuple(r) for r in site_groups(permits).collect()} == want


def tiles(permits, eligible):
    out = defaultdict(lambda: [0, 0])
    for p in permits:
        if p["x"] and p["y"] is not None:
            for side in (1000, 10_000, 100_000):
                tile = out[side, p["x"] // side, p["y"] // side]
                tile[0] += 1
                tile[1] += eligible[p["base_id"]]
    return {(*k, *v) for k, v in out.items()}


def test_map_tiles(spark, case):
    path, con = case
    eligible = {i: flags[4] for i, flags in plain.eligibility(con).items()}
    assert found(spark, path, "permit_map_tiles") == tiles(plain.table(con, "permits"), eligible)


def test_map_tiles_of_negative_coordinates(spark):
    rows = [(1, -1, -1), (2, -1000, 0), (3, -1001, 5), (4, 0, 5), (5, 7, None), (6, 99_999, -100_000), (7, 100_000, -100_001)]
    empty = {n: spark.createDataFrame([], s) for n, s in schemas.TABLES.items()}
    t = TableSet.of(spark, **{**empty, "permits": spark.createDataFrame(rows, "base_id long, x int, y int")})
    want = tiles([dict(zip(("base_id", "x", "y"), r)) for r in rows], defaultdict(bool))
    assert {tuple(r) for r in permit_map_tiles(t).collect()} == want


def _odd_crossings(ring, x, y):
    return sum(
        (a["y"] > y) != (b["y"] > y) and x < a["x"] + (y - a["y"]) * (b["x"] - a["x"]) / (b["y"] - a["y"]) for a, b in zip(ring, ring[1:])
    ) % 2 == 1


def _usable(shape):
    rings = shape["rings"]
    return shape["pin"] is not None and bool(rings) and all(
        r and len(r) >= 4 and all(v and None not in (v["x"], v["y"]) for v in r) and r[0] == r[-1] for r in rings
    )


def holders(shapes, x, y):
    """Parcels with a polygon around the point, by testing all of them."""
    return {
        s["pin"] for s in shapes
        if _odd_crossings(s["rings"][0], x, y) and not any(_odd_crossings(hole, x, y) for hole in s["rings"][1:])
    }


def points(con):
    newest = {}
    for s in sorted(plain.table(con, "address_sites"), key=lambda s: s["object_id"]):
        if s["x"] is not None and plain.site_key(s) is not None:
            newest[plain.site_key(s)] = s
    return {key: s for key, s in newest.items() if s["x"] != 0 and s["y"] is not None}


def test_repair_parcel_numbers(spark, case):
    path, con = case
    shapes = plain.table(con, "parcel_shapes")
    pins, usable, at = {s["pin"] for s in shapes} - {None}, [s for s in shapes if _usable(s)], points(con)
    bare = lambda text: "".join(c for c in text or "" if c.isascii() and c.isalnum()).upper()
    spelled = defaultdict(set)
    for pin in pins:
        spelled[bare(pin)].add(pin)
    want = set()
    for p in plain.table(con, "permits"):
        if (p["parcel_no"] or "").strip(" ") and p["parcel_no"] in pins:
            continue
        method, matches = "spelling", spelled[bare(p["parcel_no"])] if bare(p["parcel_no"]) else set()
        if not matches and (point := at.get(plain.permit_key(p))):
            method, matches = "location", holders(usable, point["x"], point["y"])
        if matches:
            want.add((p["base_id"], method, len(matches), min(matches) if len(matches) == 1 else None))
    assert {w[1] for w in want} >= {"spelling"}
    assert found(spark, path, "repair_parcel_numbers") == want


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, c in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, d in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (c != d))
    return row[-1]


def test_repair_addresses(spark, case):
    path, con = case
    usable, known = [s for s in plain.table(con, "parcel_shapes") if _usable(s)], {plain.site_key(s) for s in plain.table(con, "address_sites")}
    within = defaultdict(list)
    for key, s in points(con).items():
        for pin in holders(usable, s["x"], s["y"]):
            within[pin].append((key, s["object_id"]))
    want = set()
    for p in plain.table(con, "permits"):
        wrong = plain.permit_key(p)
        if wrong not in known and within[p["parcel_no"]]:
            distance, newest, key = min((edits(wrong, key), -object_id, key) for key, object_id in within[p["parcel_no"]])
            want.add((p["base_id"], len(within[p["parcel_no"]]), key, -newest, distance))
    assert want
    assert found(spark, path, "repair_addresses") == want


def test_a_busy_parcel_is_compared_in_parts(spark):
    # Made-up keys: one parcel with many unknown addresses, one with a single one, one without addresses.
    rng = random.Random(5)
    key = lambda: "".join(rng.choice("ABC-1 ") for _ in range(rng.randint(1, 9)))
    cases = {("BUSY", key()) for _ in range(2500)} | {("CALM", "A1"), ("BARE", "B1")}
    within = [("BUSY", k, i) for i, k in enumerate(sorted({key() for _ in range(12)}))] + [("CALM", "A-1", 50), ("CALM", "AB1", 51), ("ELSE", "A1", 52)]
    want = set()
    for pin, wrong in cases:
        near = [(edits(wrong, k), -i, k) for p, k, i in within if p == pin]
        want |= {(pin, wrong, len(near), *min(near))} if near else set()
    best = repair._nearest_spelling(spark.createDataFrame(list(cases), "pin string, wrong string"), spark.createDataFrame(within, "pin string, id string, object_id long"))
    got = best.select("pin", "wrong", "addresses", "best.*", F.spark_partition_id()).collect()
    assert {tuple(r)[:-1] for r in got} == want and len(got) == len(want)
    assert len({r[-1] for r in got if r.pin == "BUSY"}) > 2


def test_points_in_holes_and_in_large_and_tiny_parcels(spark):
    box = lambda x, y, side: [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]
    rows = [
        ("WIDE", 1, [box(-5000.0, -5000.0, 100_000.0)]), ("RING", 2, [box(0.0, 0.0, 10.0), box(4.0, 4.0, 2.0)]),
        ("TINY", 3, [box(4.5, 4.5, 0.25)]), ("RING", 4, [box(20.0, 0.0, 10.0)]), ("FLAT", 5, [[(1.0, 1.0), (2.0, 1.0), (3.0, 1.0), (1.0, 1.0)]]),
        (None, 6, [box(0.0, 0.0, 10.0)]), ("OPEN", 7, [box(0.0, 0.0, 10.0)[:4]]), ("NONE", 8, None),
    ]
    shapes = spark.createDataFrame(rows, schemas.PARCEL_SHAPES)
    at = spark.createDataFrame([("hole", 5.5, 5.5), ("tiny", 4.6, 4.6), ("ring", 1.0, 2.0), ("second", 25.0, 5.0), ("away", -9000.0, 0.0)], "id string, x double, y double")
    got = {tuple(r) for r in parcels_at(at, shapes).collect()}
    assert got == {(p, "WIDE") for p in ("hole", "tiny", "ring", "second")} | {("tiny", "TINY"), ("ring", "RING"), ("second", "RING")}
    assert parcels_at(at, shapes.limit(0)).isEmpty()


def test_components_of_a_long_path(spark):
    path = list(range(60))
    random.Random(1).shuffle(path)
    links = [*zip(path, path[1:]), (100, 101), (101, 100), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(60)}, 100: 100, 101: 100}
