"""Attaching points to candidates and choosing the coordinates to store.

The address point wins when its x is nonzero, else the parcel centroid
when its x is nonzero, else nothing. Zero means "missing" and is tested
twice: on the raw x for the choice and on the rounded x for the write, so
an address x of 0.25 beats the parcel, rounds to 0 and is not written.
A chosen pair that cannot be stored as 32-bit integers (a NULL y, or a
value out of range) is rejected and logged instead of stopping the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpoint.functions.numbers import round_half_even_int
from parcelpoint.operators.joins import hot_keys, split_lookup_join

SOURCE_ADDRESS = "address"
SOURCE_PARCEL = "parcel"
SOURCE_NONE = "none"


def attach_points(
    candidates: DataFrame, address_points: DataFrame, parcel_points: DataFrame, split_hot_keys: bool = False
) -> DataFrame:
    """Candidates with both lookups attached, exact (binary) on key and parcel number.

    Adds a_hit, a_x, a_y (raw address point) and p_hit, p_x, p_y (raw
    centroid). Both point tables are unique on their key, so neither join
    multiplies rows. A hot key on the candidate side is split by adaptive
    skew-join handling, or, with ``split_hot_keys`` (for materialized
    candidates, as it counts them), by :func:`split_lookup_join`.
    """
    a = address_points.select(
        "lookup_key", F.lit(True).alias("a_hit"), F.col("x").alias("a_x"), F.col("y").alias("a_y")
    )
    p = parcel_points.select(
        F.col("pin").alias("parcel_no"), F.lit(True).alias("p_hit"), F.col("x").alias("p_x"), F.col("y").alias("p_y")
    )
    if split_hot_keys:
        hot_addresses, hot_parcels = hot_keys(candidates, "lookup_key"), hot_keys(candidates, "parcel_no")
        out = split_lookup_join(candidates, a, "lookup_key", hot_addresses)
        out = split_lookup_join(out, p, "parcel_no", hot_parcels)
    else:
        out = candidates.join(a, "lookup_key", "left").join(p, "parcel_no", "left")
    return out.withColumn("a_hit", F.coalesce("a_hit", F.lit(False))).withColumn(
        "p_hit", F.coalesce("p_hit", F.lit(False))
    )


def choose(attached: DataFrame) -> DataFrame:
    """Add stored lookup values, the choice, the rounded pair and the outcome flags.

    Columns added: address_x, address_y, parcel_x, parcel_y (0 on a miss, a
    NULL address y stored as 0), source, chosen_x, chosen_y (raw), x, y
    (rounded; NULL when rejected), rejected, resolved.
    """
    a_hit, p_hit = F.col("a_hit"), F.col("p_hit")
    source = (
        F.when(a_hit & (F.col("a_x") != 0), F.lit(SOURCE_ADDRESS))
        .when(p_hit & (F.col("p_x") != 0), F.lit(SOURCE_PARCEL))
        .otherwise(F.lit(SOURCE_NONE))
    )
    out = attached.withColumns(
        {
            "address_x": F.when(a_hit, F.col("a_x")).otherwise(F.lit(0.0)),
            "address_y": F.when(a_hit, F.coalesce(F.col("a_y"), F.lit(0.0))).otherwise(F.lit(0.0)),
            "parcel_x": F.when(p_hit, F.col("p_x")).otherwise(F.lit(0.0)),
            "parcel_y": F.when(p_hit, F.col("p_y")).otherwise(F.lit(0.0)),
            "source": source,
        }
    )
    src = F.col("source")
    out = out.withColumns(
        {
            "chosen_x": F.when(src == SOURCE_ADDRESS, F.col("a_x"))
            .when(src == SOURCE_PARCEL, F.col("p_x"))
            .otherwise(F.lit(0.0)),
            "chosen_y": F.when(src == SOURCE_ADDRESS, F.col("a_y"))
            .when(src == SOURCE_PARCEL, F.col("p_y"))
            .otherwise(F.lit(0.0)),
        }
    )
    rx, ry = round_half_even_int(F.col("chosen_x")), round_half_even_int(F.col("chosen_y"))
    out = out.withColumns({"_rx": rx, "_ry": ry})
    rejected = F.col("_rx").isNull() | F.col("_ry").isNull()
    out = out.withColumn("rejected", rejected)
    return out.withColumns(
        {
            "x": F.when(~F.col("rejected"), F.col("_rx")),
            "y": F.when(~F.col("rejected"), F.col("_ry")),
            "resolved": ~F.col("rejected") & (F.col("_rx") != 0),
        }
    ).drop("_rx", "_ry")


def outcome(resolution: DataFrame):
    """Outcome of a resolved candidate: address, parcel, rounds_to_zero, rejected or no_match."""
    return (
        F.when(F.col("rejected"), F.lit("rejected"))
        .when(F.col("source") == SOURCE_NONE, F.lit("no_match"))
        .when(~F.col("resolved"), F.lit("rounds_to_zero"))
        .otherwise(F.col("source"))
    )
