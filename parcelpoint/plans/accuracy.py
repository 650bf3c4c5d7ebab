"""How far stand-in locations lie from the truth, where the truth is known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpoint.functions.keys import permit_key
from parcelpoint.operators.geometry import parcel_points
from parcelpoint.operators.quantiles import exact_quantiles
from parcelpoint.operators.sites import address_points
from parcelpoint.operators.util import stored
from parcelpoint.plans.matching import GROUP, anchor_sites, house_on_street, interpolate_on_streets
from parcelpoint.sources.tables import TableSet

METHODS = ("parcel", "street")


def _estimates(t: TableSet) -> DataFrame:
    """Places with a known address point and both stand-ins, with the ``permits`` at each place.

    Permits that agree in all that a location depends on are counted first, so
    an address or parcel shared by many of them weighs no more than others.
    """
    places = (
        t.permits.select(permit_key().alias("lookup_key"), "parcel_no", *house_on_street())
        .groupBy("lookup_key", "parcel_no", "h", *GROUP).agg(F.count(F.lit(1)).alias("permits"))
    )
    truth = address_points(t.address_sites).where("x != 0 and y is not null").select("lookup_key", F.col("x").alias("true_x"), F.col("y").alias("true_y"))
    known = stored(places.join(truth, "lookup_key"), "known_places")
    wanted = known.select(F.col("parcel_no").alias("pin")).distinct()
    parcels = parcel_points(t.parcel_shapes.join(wanted, "pin", "left_semi")).select(F.col("pin").alias("parcel_no"), F.struct("x", "y").alias("parcel"))
    houses = known.where("h is not null").select(*GROUP, "h").distinct()
    between = interpolate_on_streets(houses, anchor_sites(t.address_sites), own_house=False).select(*GROUP, "h", F.struct("x", "y").alias("street"))
    return known.join(parcels, "parcel_no", "left").join(between, [*GROUP, "h"], "left")


def fallback_accuracy(t: TableSet) -> DataFrame:
    """Median and 90th percentile of the error of each stand-in: ``method, permits, median_error, p90_error``.

    Measured over all permits whose address point is known. ``parcel`` is the
    centroid of the permit's parcel, ``street`` the place between the
    neighbouring houses, found as if the house itself were unknown. A method
    without any estimate has 0 permits and no errors.
    """
    error = lambda m: F.struct(F.lit(m).alias("method"), F.hypot(F.col(f"{m}.x") - F.col("true_x"), F.col(f"{m}.y") - F.col("true_y")).alias("error"))
    errors = _estimates(t).select("permits", F.inline(F.array(*map(error, METHODS))))
    found = exact_quantiles(stored(errors.where("error is not null"), "stand_in_errors"), "method", "error", (50, 90), "permits")
    at = lambda percent: F.max(F.when(F.col("percent") == percent, F.col("value")))
    summary = found.groupBy("method").agg(F.max("rows").alias("permits"), at(50).alias("median_error"), at(90).alias("p90_error"))
    methods = t.spark.createDataFrame([(m,) for m in METHODS], "method string")
    return methods.join(summary, "method", "left").select("method", F.coalesce("permits", F.lit(0)).alias("permits"), "median_error", "p90_error")
