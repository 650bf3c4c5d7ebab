"""Run reports over a resolution: outcomes, unresolved rows and revisits.

All reports read the same resolution plan (see
:func:`parcelpoint.plans.geocode.resolution`); a scheduled run
materializes it once and points the reports at that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpoint.functions.numbers import round_half_even_int
from parcelpoint.operators.resolve import outcome
from parcelpoint.operators.sites import address_points

OUTCOMES = ("address", "parcel", "rounds_to_zero", "rejected", "no_match")

# Distance in coordinate units beyond which address point and centroid disagree.
MAX_DISTANCE = 500.0


def unresolved_report(res: DataFrame) -> DataFrame:
    """Candidates that were not written, with the reason, for staff who fix the data."""
    reason = (
        F.when(F.col("rejected"), F.lit("rejected"))
        .when(F.col("source") == "none", F.lit("no_match"))
        .otherwise(F.lit("rounds_to_zero"))
    )
    return res.where(~F.col("resolved")).select("base_id", "lookup_key", "parcel_no", reason.alias("reason"))


def geocode_outcome_counts(res: DataFrame) -> DataFrame:
    """Exactly five rows: candidates per outcome, 0 where none."""
    o = outcome(res)
    sums = res.agg(*[F.count(F.when(o == name, 1)).alias(name) for name in OUTCOMES])
    stack = ", ".join(f"'{name}', `{name}`" for name in OUTCOMES)
    return sums.selectExpr(f"stack({len(OUTCOMES)}, {stack}) AS (outcome, n)")


def match_rate_by_zip(res: DataFrame) -> DataFrame:
    """Per zip of the candidates' permits: candidates, outcomes and the address match rate.

    ``res`` must carry the permits' ``zip`` column.
    """
    o = outcome(res)
    out = res.groupBy("zip").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count(F.when(o == "address", 1)).alias("by_address"),
        F.count(F.when(o == "parcel", 1)).alias("by_parcel"),
    )
    return out.withColumns(
        {
            "unresolved": F.col("candidates") - F.col("by_address") - F.col("by_parcel"),
            "address_rate": F.col("by_address") / F.col("candidates"),
        }
    ).select("zip", "candidates", "by_address", "by_parcel", "unresolved", "address_rate")


def geocode_disagreement(res: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Candidates whose usable address point lies farther than ``max_distance`` from their centroid."""
    d = F.sqrt((F.col("a_x") - F.col("p_x")) ** 2 + (F.col("a_y") - F.col("p_y")) ** 2)
    usable = F.col("a_hit") & (F.col("a_x") != 0) & F.col("a_y").isNotNull() & F.col("p_hit")
    return res.where(usable).select("base_id", d.alias("distance")).where(F.col("distance") > max_distance)


def regeocode_on_gis_change(res: DataFrame) -> DataFrame:
    """Already geocoded permits whose coordinates would change under the current layers.

    ``res`` is a resolution without the staleness test that carries the
    stored ``x``/``y`` as ``old_x``/``old_y`` and ``geocoded_at``.
    """
    changed = ~F.col("x").eqNullSafe(F.col("old_x")) | ~F.col("y").eqNullSafe(F.col("old_y"))
    return res.where(
        F.col("geocoded_at").isNotNull() & ~F.col("rejected") & (F.col("x") != 0) & changed
    ).select("base_id", "old_x", "old_y", F.col("x").alias("new_x"), F.col("y").alias("new_y"), "source")


def parcel_fallback_upgrades(permits: DataFrame, sites: DataFrame) -> DataFrame:
    """Permits placed by parcel centroid whose stored key now has a usable address point."""
    placed = permits.where(
        F.col("geocoded_at").isNotNull() & (F.col("address_x") == 0) & F.col("x").isNotNull() & (F.col("x") != 0)
    ).select("base_id", F.col("geocoded_address").alias("lookup_key"))
    pts = address_points(sites).where((F.col("x") != 0) & F.col("y").isNotNull())
    out = placed.join(pts, "lookup_key").select(
        "base_id",
        F.col("x").alias("address_x"),
        F.col("y").alias("address_y"),
        round_half_even_int("x").alias("_rx"),
        round_half_even_int("y").alias("_ry"),
    )
    ok = F.col("_rx").isNotNull() & F.col("_ry").isNotNull()
    return out.select(
        "base_id",
        "address_x",
        "address_y",
        F.when(ok, F.col("_rx")).alias("new_x"),
        F.when(ok, F.col("_ry")).alias("new_y"),
    )
