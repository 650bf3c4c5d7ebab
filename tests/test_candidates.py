"""The candidate queries against a plain Python reading of the same tables."""

import datetime as dt
from collections import Counter

import pytest

import plain
from compare import diff_rows, duck_views
from parcelpoint import jobs
from parcelpoint.plans.monitor import backlog_alert, outbox_rows
from parcelpoint.sinks.logs import append, read_log


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    path = f"{data_root}/{request.param}"
    con = duck_views(path)
    return path, con, plain.candidates(con)


def rows(spark, path, name):
    return [tuple(r) for r in getattr(jobs, name)(spark, path).collect()]


def test_candidates_and_what_is_read_off_them(spark, case):
    path, _, found = case
    assert found
    got = jobs.geocode_candidates(spark, path)
    assert diff_rows([tuple(r) for r in got.collect()], [tuple(c[k] for k in got.columns) for c in found]) is None
    want = {
        "stale_reasons": [(c["base_id"], c["never"], c["parcel_changed"], c["address_changed"]) for c in found],
        "backlog_by_city": list(Counter(c["city"] for c in found).items()),
        "backlog_count": [(len(found),)],
        "distinct_address_keys": [(k,) for k in {c["lookup_key"] for c in found}],
        "distinct_parcel_keys": [(k,) for k in {c["parcel_no"] for c in found}],
        "limit_batch": [(c["base_id"], c["lookup_key"], c["parcel_no"]) for c in sorted(found, key=lambda c: c["base_id"])[:1000]],
    }
    for name, expected in want.items():
        assert diff_rows(rows(spark, path, name), expected) is None, name


def test_eligibility_flags(spark, case):
    path, con, _ = case
    want = [(project, *flags) for project, flags in plain.eligibility(con).items()]
    assert diff_rows(rows(spark, path, "project_eligibility"), want) is None


def test_pairs_without_a_passed_final(spark, case):
    path, con, _ = case
    done = plain.finalled(con)
    pairs = jobs.join_assoc(spark, path)
    at = pairs.columns.index("a_permit_no")
    want = [tuple(r) for r in pairs.collect() if r[at] not in done]
    assert diff_rows(rows(spark, path, "without_passed_final"), want) is None


def test_requested_sites_and_shapes(spark, case):
    path, con, found = case
    keys, pins = {c["lookup_key"] for c in found}, {c["parcel_no"] for c in found}
    sites = [s["object_id"] for s in plain.table(con, "address_sites") if plain.site_key(s) in keys]
    got = [r.object_id for r in jobs.sites_for_keys(spark, path).collect()]
    assert sorted(got) == sorted(sites)
    assert [r.object_id for r in jobs.ordered_points(spark, path).collect()] == sorted(sites, reverse=True)
    shapes = [(s["shape_id"], s["pin"]) for s in plain.table(con, "parcel_shapes") if s["pin"] in pins]
    assert diff_rows(rows(spark, path, "shapes_for_parcels"), shapes) is None


def test_a_small_backlog_is_queued_once(spark, tmp_path):
    alert = backlog_alert(spark.range(3), dt.datetime(2024, 2, 1, 7, 15), recipient="team@example.org", subject="s", body="b")
    for run in ("one", "one", "two"):  # the first run is retried
        append(outbox_rows(alert), str(tmp_path / "outbox"), run)
    queued = [(r.recipient, r.subject, r.body) for r in read_log(spark, str(tmp_path / "outbox")).collect()]
    assert queued == [("team@example.org", "s", "b")] * 2
