"""Projects that concern one site, whatever address or parcel number they were filed under."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpoint.functions.keys import permit_key
from parcelpoint.operators.components import components
from parcelpoint.operators.joins import hot_keys, split_lookup_join
from parcelpoint.operators.util import stored


def _filled(name: str) -> Column:
    return F.length(F.trim(F.col(name))) > 0


def site_links(permits: DataFrame) -> DataFrame:
    """Links that join all permits of a parcel number or address key: each to the smallest id with it.

    A link per permit and value is enough, so a parcel with very many permits
    adds as many links as it has permits.
    """
    parcel = F.when(_filled("parcel_no"), F.concat(F.lit("parcel "), F.trim("parcel_no")))
    address = F.when(_filled("addr_number") & _filled("street"), F.concat(F.lit("address "), permit_key()))
    named = stored(permits.select("base_id", F.explode(F.array(parcel, address)).alias("name")).where("name is not null"), "site_names")
    first = named.groupBy("name").agg(F.min("base_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").select("name", "b")
    return split_lookup_join(named, first, "name", hot_keys(named, "name")).where("b != base_id").select(F.col("base_id").alias("a"), "b")


def site_groups(permits: DataFrame) -> DataFrame:
    """Each permit with its site: the smallest ``base_id`` reachable over links, and how many permits the site has."""
    placed = stored(components(site_links(permits)), "sites")
    sizes = placed.groupBy("component").agg(F.count(F.lit(1)).alias("projects"))
    sized = split_lookup_join(placed, sizes, "component", hot_keys(placed, "component"))
    return permits.select("base_id").join(sized.withColumnRenamed("node", "base_id"), "base_id", "left").select(
        "base_id", F.coalesce("component", "base_id").alias("site_id"), F.coalesce("projects", F.lit(1)).cast("long").alias("projects")
    )
