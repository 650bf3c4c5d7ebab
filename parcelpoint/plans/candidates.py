"""Selection of the permits that need geocoding.

A permit is a candidate when it has a parcel number, is stale (never
geocoded, or its parcel number or address key changed since the last
geocoding), and its project is eligible (see
:mod:`parcelpoint.operators.projects`). Only permit-side changes trigger
work: a new address point for an unchanged permit does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpoint.functions.keys import permit_key
from parcelpoint.operators.inspections import finalled_permits
from parcelpoint.operators.permits import (
    KEYED_COLUMNS,
    has_parcel_cond,
    stale_cond,
    stale_flags,
)
from parcelpoint.operators.projects import CUTOFF_YEAR, with_eligibility
from parcelpoint.operators.util import broadcast_if_small
from parcelpoint.sources.tables import TableSet

# Largest key set broadcast when child tables are restricted to the projects at hand.
RESTRICT_BROADCAST_ROWS = 1_000_000


def candidate_rows(
    t: TableSet,
    cutoff_year: int = CUTOFF_YEAR,
    require_stale: bool = True,
    ignore_case: bool = False,
    extra_columns: tuple[str, ...] = (),
    restrict_children: bool = False,
) -> DataFrame:
    """Keyed candidate permits, with ``extra_columns`` of ``permits`` carried along.

    With ``require_stale=False`` every eligible permit with a parcel number
    is a candidate (a full re-geocoding). ``restrict_children`` first cuts
    the master and associated permits and the inspections down to the
    projects at hand, which pays off when ``t.permits`` is a small slice
    such as a streaming micro-batch; the key sets are broadcast only when
    their size is checked to be small.
    """
    keyed = t.permits.select(permit_key().alias("lookup_key"), *KEYED_COLUMNS[1:], *extra_columns)
    rows = keyed.where(has_parcel_cond())
    if require_stale:
        rows = rows.where(stale_cond(rows, ignore_case))
    master, assoc, inspections = t.master_permits, t.assoc_permits, t.inspections
    if restrict_children:
        ids = broadcast_if_small(rows.select("base_id"), RESTRICT_BROADCAST_ROWS)
        master = master.join(ids, "base_id", "left_semi")
        assoc = assoc.join(ids, "base_id", "left_semi")
        permit_nos = broadcast_if_small(assoc.select("permit_no").distinct(), RESTRICT_BROADCAST_ROWS)
        inspections = inspections.join(permit_nos, "permit_no", "left_semi")
    finalled = finalled_permits(inspections, t.inspection_codes)
    rows = with_eligibility(rows, master, assoc, finalled, cutoff_year)
    return rows.where("eligible").select(*KEYED_COLUMNS, *extra_columns)


def geocode_candidates(t: TableSet, cutoff_year: int = CUTOFF_YEAR, ignore_case: bool = False) -> DataFrame:
    """Open, recent permits with a parcel number that are stale: the twelve keyed columns."""
    return candidate_rows(t, cutoff_year, ignore_case=ignore_case)


def stale_reasons(t: TableSet, cutoff_year: int = CUTOFF_YEAR) -> DataFrame:
    """Each candidate with the three reasons it needs geocoding."""
    c = candidate_rows(t, cutoff_year)
    flags = stale_flags(c)
    return c.select("base_id", *[flags[k].alias(k) for k in ("never", "parcel_changed", "address_changed")])


def limit_batch(candidates: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` candidates with the smallest ids (a global top-n, no full sort)."""
    return candidates.orderBy("base_id").limit(n)


def distinct_address_keys(candidates: DataFrame) -> DataFrame:
    """Distinct keys the candidates need looked up (binary comparison)."""
    return candidates.select("lookup_key").distinct()


def distinct_parcel_keys(candidates: DataFrame) -> DataFrame:
    """Distinct parcel numbers the candidates need looked up (binary comparison)."""
    return candidates.select("parcel_no").distinct()


def backlog_count(candidates: DataFrame) -> DataFrame:
    """Exactly one row: the number of candidates."""
    return candidates.agg(F.count(F.lit(1)).alias("n"))
