"""Address sites: keys, validity and the newest valid point per key.

A site is valid when its x is present; y is not checked, so a site with a
NULL y is still chosen and its permit is rejected later. Validity comes
before recency: a newest site with a NULL x yields to an older one, while
a newest site with x = 0 is valid, hides older ones and later sends its
permit to the parcel fallback.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpoint.functions.keys import site_key


def site_address_keys(sites: DataFrame) -> DataFrame:
    """Each site's key (NULL for incomplete sites)."""
    return sites.select("object_id", site_key().alias("lookup_key"))


def valid_points(sites: DataFrame) -> DataFrame:
    """Sites whose x is present."""
    return sites.where(F.col("x").isNotNull()).select("object_id", "x", "y")


def keyed_valid_sites(sites: DataFrame) -> DataFrame:
    """Valid sites with a key, as ``object_id, lookup_key, x, y``."""
    return (
        sites.where(F.col("x").isNotNull())
        .select("object_id", site_key().alias("lookup_key"), "x", "y")
        .where(F.col("lookup_key").isNotNull())
    )


def latest_per_key(keyed: DataFrame, key: str = "lookup_key") -> DataFrame:
    """Per key, the row with the greatest ``object_id``.

    ``max`` over a struct led by the unique ``object_id`` picks that row with
    a partial (map-side) aggregation, so a key held by many sites adds one
    row per task to the shuffle instead of sorting its whole group.
    """
    best = keyed.groupBy(key).agg(F.max(F.struct("object_id", "x", "y")).alias("_best"))
    return best.select(key, "_best.object_id", "_best.x", "_best.y")


def address_points(sites: DataFrame) -> DataFrame:
    """One point per site key: the newest valid site (``lookup_key, object_id, x, y``)."""
    return latest_per_key(keyed_valid_sites(sites))


def sites_for_keys(sites: DataFrame, keys: DataFrame) -> DataFrame:
    """Sites whose key was requested; ``keys`` has a ``lookup_key`` column."""
    keyed = sites.select("object_id", site_key().alias("lookup_key"), "x", "y").where(
        F.col("lookup_key").isNotNull()
    )
    return keyed.join(keys.select("lookup_key"), "lookup_key", "left_semi").select(
        "object_id", "lookup_key", "x", "y"
    )
