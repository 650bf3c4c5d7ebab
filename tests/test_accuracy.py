"""Errors of stand-in locations and exact quantiles, against plain Python."""

import math
import random
from collections import defaultdict

import plain
import pytest
from compare import diff_rows, duck_views
from parcelpoint import jobs
from parcelpoint.operators.quantiles import exact_quantiles
from test_matching import norm, permit_zip5, zip5


def quantile(values, percent):
    """The smallest value that at least so many percent don't exceed."""
    return sorted(values)[(len(values) * percent + 99) // 100 - 1] if values else None


def test_quantiles(spark):
    rng = random.Random(5)
    values = {
        "ties": [0.0] * 700 + [rng.random() for _ in range(300)], "wide": [10 ** rng.uniform(-9, 12) for _ in range(999)],
        "near": [1e6 + i / 1e4 for i in range(501)], "one": [3.5], "ten": [float(i) for i in range(10)],
    }
    rows = [(k, v) for k, some in values.items() for v in some] + [("ten", None), ("none", None)]
    rng.shuffle(rows)
    got = exact_quantiles(spark.createDataFrame(rows, "k string, v double"), "k", "v", (1, 50, 90, 100)).collect()
    assert {(r.k, r.percent): (r.value, r.rows) for r in got} == {(k, p): (quantile(v, p), len(v)) for k, v in values.items() for p in (1, 50, 90, 100)}


def test_quantiles_of_counted_rows(spark):
    rows = spark.createDataFrame([("a", 5.0, 8), ("a", 1.0, 1), ("a", 9.0, 1)], "k string, v double, n long")
    assert {r.percent: r.value for r in exact_quantiles(rows, "k", "v", (10, 11, 90, 91), "n").collect()} == {10: 1.0, 11: 5.0, 90: 5.0, 91: 9.0}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_fallback_accuracy(spark, data_root, tables):
    path = f"{data_root}/{tables}"
    con = duck_views(path)
    parcels = {r.pin: (r.x, r.y) for r in jobs.parcel_points(spark, path).collect()}
    newest, streets = {}, defaultdict(dict)
    for s in sorted(plain.table(con, "address_sites"), key=lambda s: s["object_id"]):
        if s["x"] is not None and plain.site_key(s) is not None:
            newest[plain.site_key(s)] = s
        if s["x"] and s["y"] is not None and not (s["unit"] or "").strip(" ") and s["house"] is not None:
            streets[norm(s["street"]), norm(s["community"]), zip5(s["zip"])][s["house"]] = s["x"], s["y"]
    errors = {"parcel": [], "street": []}
    for p in plain.table(con, "permits"):
        site = newest.get(plain.permit_key(p))
        if not site or site["x"] == 0 or site["y"] is None:
            continue
        true = site["x"], site["y"]
        if p["parcel_no"] in parcels:
            errors["parcel"].append(math.dist(true, parcels[p["parcel_no"]]))
        number, group = (p["addr_number"] or "").strip(" "), (norm(p["street"]), norm(p["city"]), permit_zip5(p["zip"]))
        if number.isascii() and number.isdigit() and None not in group:
            h, houses = int(number), streets[group]
            lo, hi = max((i for i in houses if i < h), default=None), min((i for i in houses if i > h), default=None)
            if lo is not None and hi is not None:
                errors["street"].append(math.dist(true, [a + (h - lo) / (hi - lo) * (b - a) for a, b in zip(houses[lo], houses[hi])]))
    want = [(m, len(e), quantile(e, 50), quantile(e, 90)) for m, e in errors.items()]
    assert all(n for _, n, _, _ in want)
    assert diff_rows([tuple(r) for r in jobs.fallback_accuracy(spark, path).collect()], want, abs_=1e-5) is None


def test_accuracy_without_estimates(spark, small):
    from parcelpoint.plans.accuracy import fallback_accuracy
    from parcelpoint.sources.tables import load_tables

    t = load_tables(spark, small)
    assert {tuple(r) for r in fallback_accuracy(t.replace(permits=t.permits.limit(0))).collect()} == {("parcel", 0, None, None), ("street", 0, None, None)}
