"""Suggested corrections for permits whose parcel number or address the GIS layers do not know."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpoint.functions.keys import permit_key, site_key
from parcelpoint.operators.locate import parcels_at
from parcelpoint.operators.sites import address_points
from parcelpoint.sources.tables import TableSet

#: Cases of one parcel that are compared with its addresses together.
PART_CASES = 256


def _spelling(column: str) -> Column:
    """Letters and digits in one case; NULL when there are none."""
    return F.nullif(F.upper(F.regexp_replace(column, "[^A-Za-z0-9]", "")), F.lit(""))


def located_addresses(t: TableSet) -> DataFrame:
    """Address points that can be placed on the map: ``id`` (their key), ``object_id``, ``x``, ``y``."""
    usable = address_points(t.address_sites).where("x != 0 and y is not null")
    return usable.select(F.col("lookup_key").alias("id"), "object_id", "x", "y")


def _matches(found: DataFrame, by: str) -> DataFrame:
    """How many pins each value of ``by`` leads to, and the pin if there is one only."""
    pins = found.groupBy(by).agg(F.count(F.lit(1)).alias("matches"), F.min("pin").alias("pin"))
    return pins.select(by, "matches", F.when(F.col("matches") == 1, F.col("pin")).alias("suggested_pin"))


def repair_parcel_numbers(t: TableSet) -> DataFrame:
    """For permits with a missing or unknown parcel number, the parcels it may stand for.

    Parcel numbers that differ only in case and punctuation come first. Only
    permits without one are placed by their address: the parcels whose polygons
    hold their address point.
    """
    pins = t.parcel_shapes.select("pin").where("pin is not null").distinct()
    blank = F.coalesce(F.length(F.trim("parcel_no")) == 0, F.lit(True))
    known = pins.select(F.col("pin").alias("parcel_no"), F.lit(True).alias("known"))
    considered = (
        t.permits.select("base_id", "parcel_no", permit_key().alias("id")).join(known, "parcel_no", "left")
        .where(blank | F.col("known").isNull()).select("base_id", "id", _spelling("parcel_no").alias("spelling"))
    )
    alike = _matches(pins.select("pin", _spelling("pin").alias("spelling")).where("spelling is not null"), "spelling")
    spelled = considered.join(alike, "spelling", "left")
    by_spelling = spelled.where("matches is not null").select("base_id", F.lit("spelling").alias("method"), "matches", "suggested_pin")
    lost = spelled.where("matches is null").select("base_id", "id")
    points = located_addresses(t).join(lost.select("id").distinct(), "id", "left_semi")
    by_location = lost.join(_matches(parcels_at(points, t.parcel_shapes), "id"), "id")
    return by_spelling.union(by_location.select("base_id", F.lit("location"), "matches", "suggested_pin"))


def _nearest_spelling(cases: DataFrame, within: DataFrame) -> DataFrame:
    """For each (pin, wrong) of ``cases``, how many addresses its pin has and the ``best`` of them.

    A pin may stand for a whole development, with very many cases and addresses.
    Its cases are dealt into parts of about PART_CASES, and each part meets all
    addresses of the pin on its own, so that no task compares a whole pin.
    """
    tasks = int(cases.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # given, since small rows with much work would be merged into few tasks
    parts = cases.groupBy("pin").agg(F.ceil(F.count(F.lit(1)) / PART_CASES).cast("int").alias("parts"))
    dealt = cases.join(parts, "pin").select("pin", F.pmod(F.xxhash64("wrong"), "parts").cast("int").alias("part"), "wrong")
    offered = within.join(parts, "pin").select("pin", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "id", "object_id")
    edits = F.levenshtein("wrong", "id")
    return dealt.repartition(tasks, "pin", "part").join(offered.repartition(tasks, "pin", "part"), ["pin", "part"]).groupBy("pin", "part", "wrong").agg(
        F.count(F.lit(1)).alias("addresses"), F.min(F.struct(edits.alias("distance"), (-F.col("object_id")).alias("newest"), "id")).alias("best")
    ).drop("part")


def repair_addresses(t: TableSet) -> DataFrame:
    """For permits whose address no site has, the address in their parcel that is spelled most like it.

    Permits that share a parcel and an address are compared once.
    """
    site_keys = t.address_sites.select(site_key().alias("wrong")).where("wrong is not null").distinct()
    considered = t.permits.where("parcel_no is not null").select("base_id", F.col("parcel_no").alias("pin"), permit_key().alias("wrong")).join(site_keys, "wrong", "left_anti")
    cases = considered.select("pin", "wrong").distinct()
    shapes = t.parcel_shapes.join(cases.select("pin").distinct(), "pin", "left_semi")
    addresses = located_addresses(t)
    within = parcels_at(addresses, shapes).join(addresses.select("id", "object_id"), "id")
    best = _nearest_spelling(cases, within)
    return considered.join(best, ["pin", "wrong"]).select(
        "base_id", "addresses", F.col("best.id").alias("suggested_key"), (-F.col("best.newest")).alias("object_id"), "best.distance"
    )
