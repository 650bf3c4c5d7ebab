"""Eligibility: some master by associated pair qualifies, decided without fan-out."""

import datetime as dt

import pytest

from parcelpoint import schemas
from parcelpoint.operators.projects import eligibility_flags
from parcelpoint.plans.candidates import geocode_candidates
from parcelpoint.sources.tables import TableSet


def d(y, m=6, day=1):
    return dt.datetime(y, m, day)


CODES = [("F1", 1, 2, "final"), ("F0", 1, 1, "final of an uncounted type"), ("FN", 1, None, "final without type"), ("R", 0, 2, "rough")]

# project id -> (masters, associated permits, inspections)
CASES = {
    1: ([(d(2015, 1, 1), None, None)], [], [], True),
    2: ([(d(2014, 12, 31), None, None)], [("2a", d(2016), None)], [], False),
    3: ([(None, None, None)], [("3a", d(2016), None)], [], True),
    4: ([], [("4a", d(2016), None)], [], True),
    5: ([], [], [], False),
    6: ([(d(2016), None, None)], [("6a", d(2016), d(2017))], [], False),
    7: ([(d(2016), None, None)], [("7a", d(2016), None)], [("7a", "F1", "A", 1)], False),
    8: ([(d(2016), None, None)], [("8a", d(2016), None), ("8b", d(2013), None)], [("8a", "F1", "P", 2)], True),
    9: ([(d(2016), d(2017), None)], [("9a", d(2016), None)], [], False),
    10: ([(d(2016), None, d(2017))], [("10a", d(2016), None)], [], False),
    11: ([(d(2016), None, None)], [("11a", d(2016), None)], [("11a", "F0", "A", 3), ("11a", "FN", "A", 4)], True),
    12: ([(d(2016), None, None)], [("12a", d(2016), None)], [("12a", "F1", "A", None)], False),
    13: ([(d(2016), None, None)] * 2, [("13a", d(2016), None)] * 3, [("13a", "F1", "a", 5), ("13a", "F1", " P", 6)], True),
    14: ([(d(2016), None, None)], [("14a", d(2016), None)], [("14a", "R", "A", 7), ("14a", "ZZ", "A", 8)], True),
}


@pytest.fixture(scope="module")
def tables(spark):
    permits, masters, assocs, insps = [], [], [], []
    for pid, (ms, as_, ins, _) in CASES.items():
        permits.append((pid, "1", None, "OAK", None, "ELM", "32001", "P1") + (None,) * 9)
        masters += [(pid,) + m for m in ms]
        assocs += [(pid,) + a for a in as_]
        insps += [(rid, pno, code, res, None) for pno, code, res, rid in ins]
    return TableSet.of(
        spark,
        permits=spark.createDataFrame(permits, schemas.PERMITS),
        master_permits=spark.createDataFrame(masters, schemas.MASTER_PERMITS),
        assoc_permits=spark.createDataFrame(assocs, schemas.ASSOC_PERMITS),
        inspections=spark.createDataFrame(insps, schemas.INSPECTIONS),
        inspection_codes=spark.createDataFrame(CODES, schemas.INSPECTION_CODES),
    )


def test_flags_decide_eligibility(tables):
    got = {r.base_id: r.eligible for r in eligibility_flags(
        tables.permits, tables.master_permits, tables.assoc_permits, tables.inspections, tables.inspection_codes
    ).collect()}
    assert got == {pid: case[3] for pid, case in CASES.items()}


def test_candidates_once_per_project(tables):
    ids = [r.base_id for r in geocode_candidates(tables).collect()]
    assert sorted(ids) == sorted(pid for pid, case in CASES.items() if case[3])


def test_restricted_children_give_same_candidates(spark, odd):
    from parcelpoint.plans.candidates import candidate_rows
    from parcelpoint.sources.tables import load_tables

    t = load_tables(spark, odd)
    full = sorted(tuple(r) for r in candidate_rows(t).collect())
    assert full == sorted(tuple(r) for r in candidate_rows(t, restrict_children=True).collect())
