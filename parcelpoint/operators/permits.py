"""Permit projections and filters: keys, parcel presence and staleness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpoint.functions.keys import permit_key

# The twelve columns that geocoding needs from a permit, key first.
KEYED_COLUMNS = [
    "lookup_key",
    "base_id",
    "parcel_no",
    "x",
    "y",
    "address_x",
    "address_y",
    "parcel_x",
    "parcel_y",
    "geocoded_at",
    "geocoded_parcel",
    "geocoded_address",
]


def project_permits(permits: DataFrame) -> DataFrame:
    """Permits reduced to the permit key plus the eleven stored columns geocoding reads."""
    return permits.select(permit_key().alias("lookup_key"), *KEYED_COLUMNS[1:])


def has_parcel_cond(col: str = "parcel_no") -> Column:
    """The parcel number holds a character other than space.

    The separate ``IS NOT NULL`` conjunct is pushed to the Parquet scan.
    """
    return F.col(col).isNotNull() & F.coalesce(F.length(F.trim(F.col(col))) > 0, F.lit(False))


def has_parcel(permits: DataFrame) -> DataFrame:
    """Permits with a parcel number, even when their address would match."""
    return permits.where(has_parcel_cond())


def _differs(current: Column, stored: Column, ignore_case: bool) -> Column:
    a, b = F.rtrim(current), F.rtrim(F.coalesce(stored, F.lit("")))
    if ignore_case:
        a, b = F.lower(a), F.lower(b)
    return F.coalesce(a != b, F.lit(False))


def stale_flags(keyed: DataFrame, ignore_case: bool = False) -> dict[str, Column]:
    """Why a keyed permit needs geocoding: never geocoded, parcel changed, address changed.

    Comparisons ignore trailing spaces only and are case-sensitive unless
    ``ignore_case``; a NULL parcel number is never "changed".
    """
    return {
        "never": F.col("geocoded_at").isNull(),
        "parcel_changed": _differs(F.col("parcel_no"), F.col("geocoded_parcel"), ignore_case),
        "address_changed": _differs(F.col("lookup_key"), F.col("geocoded_address"), ignore_case),
    }


def stale_cond(keyed: DataFrame, ignore_case: bool = False) -> Column:
    f = stale_flags(keyed, ignore_case)
    return f["never"] | f["parcel_changed"] | f["address_changed"]


def stale_permits(keyed: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Keyed permits never geocoded, or whose parcel number or key changed since."""
    return keyed.where(stale_cond(keyed, ignore_case))
