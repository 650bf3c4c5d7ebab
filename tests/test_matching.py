"""Second-chance matchers against plain-Python brute force over the odd-rows tables."""

import random
import re

import pytest
from pyspark.sql import functions as F

from parcelpoint.plans import matching as M
from parcelpoint.plans.candidates import candidate_rows
from parcelpoint.plans.geocode import resolution
from parcelpoint.sources.tables import load_tables

DIRS = None


def norm(v):
    return None if v is None else re.sub(" {2,}", " ", v.upper().strip(" "))


def opt(v):
    return "-" + v.strip(" ") if v is not None and v.strip(" ") else ""


def zip5(v):
    n = norm(v)
    return None if n is None else n[:5]


def permit_zip5(v):
    z = zip5(v)
    return z if z is not None and z.strip(" ") else "99999"


def permit_nkey(r):
    z = permit_zip5(r["zip"])
    return (norm(r["addr_number"]) or "") + "-" + opt(norm(r["pre_dir"])) + (norm(r["street"]) or "") + "-" + \
        opt(norm(r["post_dir"])) + (norm(r["city"]) or "") + z


def site_nkey(s):
    if s["house"] is None or s["street"] is None or s["community"] is None or s["zip"] is None:
        return None
    return str(s["house"]) + "-" + opt(norm(s["unit"])) + opt(norm(s["pre_dir"])) + norm(s["street"]) + "-" + \
        opt(norm(s["suffix_dir"])) + norm(s["community"])[:50] + zip5(s["zip"])[:50]


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.fixture(scope="module")
def data(spark, odd):
    t = load_tables(spark, odd)
    cands = [r.asDict() for r in candidate_rows(t, extra_columns=M.ADDRESS_PARTS).collect()]
    sites = [r.asDict() for r in t.address_sites.collect()]
    exact = {r.lookup_key for r in M.address_points(t.address_sites).collect()}
    return t, cands, sites, exact


def test_normalized_matches(data):
    t, cands, sites, exact = data
    best = {}
    for s in sites:
        k = site_nkey(s)
        if s["x"] is not None and k is not None and (k not in best or s["object_id"] > best[k]["object_id"]):
            best[k] = s
    want = {c["base_id"]: best[permit_nkey(c)]["object_id"] for c in cands
            if c["lookup_key"] not in exact and permit_nkey(c) in best}
    got = {r.base_id: r.object_id for r in M.normalized_address_points(t).collect()}
    assert got == want


def test_fuzzy_matches(data):
    t, cands, sites, exact = data
    normalized = {r.base_id for r in M.normalized_address_points(t).collect()}
    want = {}
    for c in cands:
        if c["lookup_key"] in exact or c["base_id"] in normalized:
            continue
        options = []
        for s in sites:
            if s["x"] is None or s["house"] is None or (s["unit"] is not None and s["unit"].strip(" ")):
                continue
            if str(s["house"]) != norm(c["addr_number"]) or norm(s["community"]) != norm(c["city"]):
                continue
            if zip5(s["zip"]) != permit_zip5(c["zip"]) or s["street"] is None or c["street"] is None:
                continue
            d = lev(norm(c["street"]), norm(s["street"]))
            if 1 <= d <= 2:
                options.append((d, -s["object_id"]))
        if options:
            d, neg = min(options)
            want[c["base_id"]] = (-neg, d)
    got = {r.base_id: (r.object_id, r.distance) for r in M.fuzzy_address_match(t).collect()}
    assert got == want


def test_interpolation_and_model(spark, data):
    t, _, sites, _ = data
    res = [r.asDict() for r in resolution(t, extra_columns=("addr_number", "street", "city", "zip")).collect()]
    refs = {}
    for s in sites:
        if s["x"] is None or s["y"] is None or s["x"] == 0 or s["house"] is None:
            continue
        if s["unit"] is not None and s["unit"].strip(" "):
            continue
        g = (norm(s["street"]), norm(s["community"]), zip5(s["zip"]))
        k = (g, s["house"])
        if k not in refs or s["object_id"] > refs[k]["object_id"]:
            refs[k] = s
    by_group = {}
    for (g, h), s in refs.items():
        by_group.setdefault(g, []).append((h, s["x"], s["y"]))
    want_i, want_m = {}, {}
    for r in res:
        num = (r["addr_number"] or "").strip(" ")
        if r["source"] != "none" or not re.fullmatch("[0-9]+", num):
            continue
        h = int(num)
        pts = sorted(by_group.get((norm(r["street"]), norm(r["city"]), permit_zip5(r["zip"])), []))
        lo = [p for p in pts if p[0] <= h]
        hi = [p for p in pts if p[0] >= h]
        if lo and hi:
            a, b = lo[-1], hi[0]
            f = 0 if a[0] == b[0] else (h - a[0]) / (b[0] - a[0])
            want_i[r["base_id"]] = (a[0], b[0], a[1] + f * (b[1] - a[1]), a[2] + f * (b[2] - a[2]))
        if len(pts) >= 3 and pts[0][0] <= h <= pts[-1][0]:
            n = len(pts)
            mh = sum(p[0] for p in pts) / n
            vh = sum((p[0] - mh) ** 2 for p in pts)
            fit = []
            for i in (1, 2):
                m = sum(p[i] for p in pts) / n
                slope = sum((p[0] - mh) * (p[i] - m) for p in pts) / vh
                fit.append(m + slope * (h - mh))
            want_m[r["base_id"]] = (fit[0], fit[1], n)
    got_i = {r.base_id: (r.lo_house, r.hi_house, r.x, r.y) for r in M.street_interpolation(t).collect()}
    assert got_i.keys() == want_i.keys()
    for k, v in want_i.items():
        assert got_i[k][:2] == v[:2] and got_i[k][2:] == pytest.approx(v[2:], rel=1e-9)
    got_m = {r.base_id: (r.x, r.y, r.n_sites) for r in M.street_position_model(t).collect()}
    assert got_m.keys() == want_m.keys()
    for k, v in want_m.items():
        assert got_m[k] == pytest.approx(v, rel=1e-7)


def test_long_street_interpolates_between_neighbours(spark):
    group = {g: F.lit("A") for g in M.GROUP}
    anchors = spark.range(100_000).select((F.col("id") * 10).alias("house"), (F.col("id") * 5.0).alias("x"), F.lit(1.0).alias("y"))
    points = spark.range(99_999).select((F.col("id") * 10 + 4).alias("h"))
    got = M.interpolate_on_streets(points.withColumns(group), anchors.withColumns(group))
    right = (F.col("lo_house") == F.col("h") - 4) & (F.col("hi_house") == F.col("h") + 6) & (F.abs(F.col("x") - F.col("h") / 2) < 1e-6)
    assert got.where(right).count() == 99_999


def test_blank_permit_zip_is_the_placeholder(spark):
    rows = spark.createDataFrame([(None,), ("  ",), (" 84020-1234",)], "zip string")
    assert [r[0] for r in rows.select(M._permit_zip5("zip")).collect()] == ["99999", "99999", "84020"]


def test_interpolation_on_random_streets(spark):
    draw = random.Random(3)
    anchors = {(g, draw.randrange(60)): (draw.random(), draw.random()) for g in "abcd" for _ in range(12)}
    points = {(g, draw.randrange(-3, 65)) for g in "abcde" for _ in range(50)}
    rest = {"g_community": F.lit("c"), "g_zip": F.lit("z")}
    a = spark.createDataFrame([(*k, *v) for k, v in anchors.items()], "g_street string, house long, x double, y double")
    p = spark.createDataFrame(list(points), "g_street string, h long")
    got = {(r.g_street, r.h): (r.lo_house, r.hi_house, r.x, r.y) for r in M.interpolate_on_streets(p.withColumns(rest), a.withColumns(rest)).collect()}
    want = {}
    for g, h in points:
        houses = [house for street, house in anchors if street == g]
        lo, hi = max((k for k in houses if k <= h), default=None), min((k for k in houses if k >= h), default=None)
        if lo is not None and hi is not None:
            share = 0 if lo == hi else (h - lo) / (hi - lo)
            want[g, h] = (lo, hi, *(s + share * (e - s) for s, e in zip(anchors[g, lo], anchors[g, hi])))
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_cascade_takes_the_first_usable_point(data):
    t, cands, sites, _ = data
    points = {s["object_id"]: (s["x"], s["y"]) for s in sites}
    offers = {c["base_id"]: [] for c in cands}

    def usable(x, y):
        fits = x is not None and y is not None and all(abs(v) < 3e9 and -(2**31) <= round(v) < 2**31 for v in (x, y))
        return fits and round(x) != 0

    for r in resolution(t).collect():
        offers[r.base_id] += [("address", r.a_x, r.a_y), ("parcel", r.p_x, r.p_y)]
    for r in M.normalized_address_points(t).collect():
        offers[r.base_id].append(("normalized", r.x, r.y))
    for r in M.fuzzy_address_match(t).collect():
        offers[r.base_id].append(("fuzzy", *points[r.object_id]))
    for r in M.street_interpolation(t).collect():
        offers[r.base_id].append(("interpolated", r.x, r.y))
    want = {}
    for base_id, found in offers.items():
        method, x, y = next((o for o in found if usable(*o[1:])), ("none", None, None))
        want[base_id] = (method, None if x is None else round(x), None if y is None else round(y))
    rows = M.geocode_cascade(t).collect()
    assert len(rows) == len(want) and {r.base_id: (r.method, r.x, r.y) for r in rows} == want
    assert len({r.method for r in rows}) >= 4
