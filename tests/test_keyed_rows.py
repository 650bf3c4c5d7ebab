"""Queries that rest on address keys, points and finals, against plain Python over every row."""

import math
from collections import Counter, defaultdict

import pytest

import plain
from compare import diff_rows, duck_views
from parcelpoint import jobs

DIRECTIONS = {"N", "S", "E", "W", "NE", "NW", "SE", "SW"}
LOW, HIGH = -(2**31), 2**31 - 1


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    """Checks a query's rows against expected ones, and reads tables."""
    path = f"{data_root}/{request.param}"
    con = duck_views(path)

    def check(name, want):
        got = getattr(jobs, name)(spark, path)
        assert want and diff_rows([tuple(r) for r in got.collect()], want) is None, name

    return check, lambda name: plain.table(con, name)


def newest(sites):
    found = {}
    for s in sorted(sites, key=lambda s: s["object_id"]):
        if s["x"] is not None and plain.site_key(s) is not None:
            found[plain.site_key(s)] = s
    return found


def fits(v):
    return v is not None and LOW <= round(v) <= HIGH


def test_keys_of_permits_and_sites(case):
    check, table = case
    permits, kept = table("permits"), ["base_id", "parcel_no", "x", "y", "address_x", "address_y", "parcel_x", "parcel_y", "geocoded_at", "geocoded_parcel", "geocoded_address"]
    check("permit_address_key", [(p["base_id"], plain.permit_key(p)) for p in permits])
    check("project_permits", [(plain.permit_key(p), *(p[c] for c in kept)) for p in permits])
    check("site_address_key", [(s["object_id"], plain.site_key(s)) for s in table("address_sites")])
    bare = lambda text: (text or "").rstrip(" ")
    check("stale_permits", [
        (p["base_id"], plain.permit_key(p)) for p in permits
        if p["geocoded_at"] is None or bare(plain.permit_key(p)) != bare(p["geocoded_address"])
        or p["parcel_no"] is not None and bare(p["parcel_no"]) != bare(p["geocoded_parcel"])
    ])


def test_newest_points(case):
    check, table = case
    points = newest(table("address_sites"))
    for name in ("address_points", "latest_valid_site"):
        check(name, [(key, s["object_id"], s["x"], s["y"]) for key, s in points.items()])
    upgrades = []
    for p in table("permits"):
        s = points.get(p["geocoded_address"])
        if p["geocoded_at"] and p["address_x"] == 0 and p["x"] and s and s["x"] != 0 and s["y"] is not None:
            both = fits(s["x"]) and fits(s["y"])
            upgrades.append((p["base_id"], s["x"], s["y"], *((round(s["x"]), round(s["y"])) if both else (None, None))))
    check("parcel_fallback_upgrades", upgrades)


def test_doubtful_sites(case):
    check, table = case
    sites, at, issues, collisions = table("address_sites"), defaultdict(list), [], []
    permits = Counter(map(plain.permit_key, table("permits")))
    for s in sites:
        key, unit = plain.site_key(s), s["unit"]
        direction = unit is not None and unit.strip(" ") in DIRECTIONS
        found = {
            "no_key": key is None, "null_x": s["x"] is None, "null_y": s["y"] is None, "zero_x": s["x"] == 0,
            "out_of_range": any(s[c] is not None and not fits(s[c]) for c in "xy"),
            "blank_unit": unit is not None and not unit.strip(" "), "unit_is_direction": direction,
        }
        if any(found.values()):
            issues.append((s["object_id"], sorted(k for k, v in found.items() if v)))
        if key is not None and s["x"] is not None:
            at[key].append((s["x"], s["y"]))
        if key is not None and direction:
            collisions.append((s["object_id"], key, permits[key]))
    check("validate_address_sites", issues)
    check("unit_direction_collisions", collisions)
    ambiguous = []
    for key, pairs in at.items():
        xs, ys = zip(*([p for p in pairs if p[1] is not None] or [(0, 0)]))
        if len(set(pairs)) > 1:
            ambiguous.append((key, len(pairs), len(set(pairs)), math.hypot(max(xs) - min(xs), max(ys) - min(ys))))
    check("address_key_ambiguity", ambiguous)


def test_passed_final_counts(case):
    check, table = case
    final = {c["inspection_code"] for c in table("inspection_codes") if c["is_final"] == 1 and c["code_type"] not in (None, 1)}
    counts = Counter()
    for i in table("inspections"):
        if i["inspection_code"] in final and i["result"] in ("A", "P"):
            counts[i["permit_no"]] += i["insp_req_id"] is not None
    check("passed_final_counts", list(counts.items()))
