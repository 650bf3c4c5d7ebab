"""Second-chance locations for candidates the exact key misses.

* ``normalized_address_points``: the same key layout over upper-cased,
  trimmed, space-collapsed parts with a five-character zip.
* ``fuzzy_address_match``: same house number, city and zip, with a street
  spelled at most two edits away.
* ``street_interpolation``: position between the nearest lower and higher
  house numbers on the same street (an as-of lookup done with one window
  per street, never a join of all pairs).
* ``street_position_model``: per street, a least-squares line from house
  number to x and y, fitted from the street's own address points.
* ``geocode_cascade``: every candidate at the first usable point that the
  exact lookups and these methods offer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpoint.functions.keys import MISSING_ZIP, normalized_part, normalized_permit_key, normalized_site_key
from parcelpoint.functions.numbers import round_half_even_int
from parcelpoint.operators.sites import address_points, latest_per_key
from parcelpoint.operators.util import stored
from parcelpoint.plans.candidates import candidate_rows
from parcelpoint.plans.geocode import resolution
from parcelpoint.sources.tables import TableSet

ADDRESS_PARTS = ("addr_number", "pre_dir", "street", "post_dir", "city", "zip")

# Largest street-name edit distance accepted by the fuzzy match.
MAX_EDITS = 2

# Fewest distinct house numbers a street needs before a line is fitted.
MIN_MODEL_HOUSES = 3


def _zip5(c: str) -> Column:
    return F.substring(normalized_part(c), 1, 5)


def _permit_zip5(c: str) -> Column:
    """A permit's blank zip stands for the placeholder that its lookup key has, too."""
    return F.when(F.length(F.trim(_zip5(c))) > 0, _zip5(c)).otherwise(F.lit(MISSING_ZIP))


def _blank_unit() -> Column:
    return F.col("unit").isNull() | (F.length(F.trim(F.col("unit"))) == 0)


def _exact_misses(t: TableSet) -> DataFrame:
    cands = candidate_rows(t, extra_columns=ADDRESS_PARTS)
    exact = address_points(t.address_sites).select("lookup_key")
    return cands.join(exact, "lookup_key", "left_anti")


def _normalized_matches(misses: DataFrame, sites: DataFrame) -> DataFrame:
    keyed = misses.select("base_id", normalized_permit_key().alias("nkey"))
    site_pts = sites.where(F.col("x").isNotNull()).select(
        "object_id", normalized_site_key().alias("nkey"), "x", "y"
    ).where(F.col("nkey").isNotNull())
    best = latest_per_key(site_pts, "nkey")
    return keyed.join(best, "nkey").select("base_id", "object_id", "x", "y")


def normalized_address_points(t: TableSet) -> DataFrame:
    """Candidates without an exact match but with a match on normalized keys: ``base_id, object_id, x, y``."""
    return _normalized_matches(_exact_misses(t), t.address_sites)


def _fuzzy_matches(rest: DataFrame, sites: DataFrame, max_edits: int) -> DataFrame:
    """The site spelled most like each permit of ``rest``: ``base_id, object_id, distance, x, y``.

    Sites and candidates meet on (house number, city, zip), so the edit
    distance is computed only within one address's handful of sites.
    """
    c = rest.select(
        "base_id",
        normalized_part("addr_number").alias("house_text"),
        normalized_part("city").alias("community_n"),
        _permit_zip5("zip").alias("zip_n"),
        normalized_part("street").alias("street_c"),
    )
    s = sites.where(F.col("x").isNotNull() & _blank_unit() & F.col("house").isNotNull()).select(
        "object_id",
        "x",
        "y",
        F.col("house").cast("string").alias("house_text"),
        normalized_part("community").alias("community_n"),
        _zip5("zip").alias("zip_n"),
        normalized_part("street").alias("street_s"),
    )
    pairs = c.join(s, ["house_text", "community_n", "zip_n"]).withColumn(
        "distance", F.levenshtein("street_c", "street_s", max_edits)
    )
    pairs = pairs.where(F.col("distance").between(1, max_edits))
    best = pairs.groupBy("base_id").agg(F.min(F.struct("distance", (-F.col("object_id")).alias("neg"), "x", "y")).alias("b"))
    return best.select("base_id", (-F.col("b.neg")).alias("object_id"), F.col("b.distance").alias("distance"), "b.x", "b.y")


def fuzzy_address_match(t: TableSet, max_edits: int = MAX_EDITS) -> DataFrame:
    """Remaining candidates matched to a site with a street at most ``max_edits`` edits away."""
    misses = stored(_exact_misses(t), "address_misses")
    rest = misses.join(_normalized_matches(misses, t.address_sites).select("base_id"), "base_id", "left_anti")
    return _fuzzy_matches(rest, t.address_sites, max_edits).select("base_id", "object_id", "distance")


def _street_group(street: str, community: str, zip5: Column) -> list[Column]:
    return [
        normalized_part(street).alias("g_street"),
        normalized_part(community).alias("g_community"),
        zip5.alias("g_zip"),
    ]


GROUP = ["g_street", "g_community", "g_zip"]


def anchor_sites(sites: DataFrame) -> DataFrame:
    """One usable point per (street group, house): the newest site with both coordinates and x not 0."""
    usable = sites.where(
        F.col("x").isNotNull() & F.col("y").isNotNull() & (F.col("x") != 0) & _blank_unit() & F.col("house").isNotNull()
    ).select(*_street_group("street", "community", _zip5("zip")), "house", "object_id", "x", "y")
    best = usable.groupBy(*GROUP, "house").agg(F.max(F.struct("object_id", "x", "y")).alias("b"))
    return best.select(*GROUP, "house", F.col("b.x").alias("x"), F.col("b.y").alias("y"))


def house_on_street() -> list[Column]:
    """A permit's house number ``h``, NULL unless it is all digits, and its street group."""
    num = F.trim(F.col("addr_number"))
    return [F.when(num.rlike(r"^[0-9]+\z"), num.try_cast("long")).alias("h"), *_street_group("street", "city", _permit_zip5("zip"))]


def numbered_houses(permits: DataFrame) -> DataFrame:
    """Street group and house number ``h`` of each permit whose number is all digits."""
    return permits.select("base_id", *house_on_street()).where(F.col("h").isNotNull())


def unmatched_numbered(t: TableSet) -> DataFrame:
    """Candidates that resolved to nothing and have an all-digit house number ``h``."""
    res = resolution(t, extra_columns=("addr_number", "street", "city", "zip"))
    return numbered_houses(res.where(F.col("source") == "none"))


def interpolate_on_streets(points: DataFrame, anchors: DataFrame, own_house: bool = True) -> DataFrame:
    """For distinct query points (group, ``h``): the nearest anchors at or below and at or above, and the position.

    One window per street group orders its anchors and query houses; both
    are distinct per house number, so a partition holds at most twice the
    street's house numbers however many permits share an address. Each
    anchor knows its neighbours, so one running look-back finds both ends.
    Without ``own_house`` an anchor at ``h`` itself is passed over, as if it
    were unknown.
    """
    site = F.struct(F.col("house").alias("h"), "x", "y")
    by_house, unknown = Window.partitionBy(*GROUP).orderBy("house"), F.lit(None).cast("struct<h:bigint,x:double,y:double>")
    rows = anchors.select(
        *GROUP, F.col("house").alias("pos"), F.lit(0).alias("kind"), site.alias("site"),
        F.lag(site).over(by_house).alias("previous"), F.lead(site).over(by_house).alias("next"),
    ).unionByName(
        points.select(*GROUP, F.col("h").alias("pos"), F.lit(1).alias("kind"), *(unknown.alias(c) for c in ("site", "previous", "next")))
    )
    before = Window.partitionBy(*GROUP).orderBy("pos", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = F.when(F.col("site").isNotNull(), F.struct(F.col("site").alias("lo"), "previous", "next"))
    scan = rows.withColumn("ends", F.last(ends, ignorenulls=True).over(before)).where(F.col("kind") == 1)
    here, lo, hi = F.col("ends.lo.h") == F.col("pos"), F.col("ends.lo"), F.col("ends.next")
    lo, hi = (lo, F.when(here, lo).otherwise(hi)) if own_house else (F.when(here, F.col("ends.previous")).otherwise(lo), hi)
    scan = scan.withColumn("lo", lo).withColumn("hi", hi).where(F.col("lo").isNotNull() & F.col("hi").isNotNull())
    same = F.col("lo.h") == F.col("hi.h")
    frac = F.try_divide((F.col("pos") - F.col("lo.h")).cast("double"), (F.col("hi.h") - F.col("lo.h")).cast("double"))
    x = F.when(same, F.col("lo.x")).otherwise(F.col("lo.x") + frac * (F.col("hi.x") - F.col("lo.x")))
    y = F.when(same, F.col("lo.y")).otherwise(F.col("lo.y") + frac * (F.col("hi.y") - F.col("lo.y")))
    return scan.select(
        *GROUP, F.col("pos").alias("h"), F.col("lo.h").alias("lo_house"), F.col("hi.h").alias("hi_house"),
        x.alias("x"), y.alias("y"),
    )


def _interpolated(cands: DataFrame, sites: DataFrame) -> DataFrame:
    placed = interpolate_on_streets(cands.select(*GROUP, "h").distinct(), anchor_sites(sites))
    return cands.join(placed, [*GROUP, "h"]).select("base_id", "lo_house", "hi_house", "x", "y")


def street_interpolation(t: TableSet) -> DataFrame:
    """Unmatched candidates placed between their street's nearest lower and higher house numbers."""
    return _interpolated(unmatched_numbered(t), t.address_sites)


def street_models(sites: DataFrame, min_houses: int = MIN_MODEL_HOUSES) -> DataFrame:
    """Per street group with enough houses: x = a + b*house and y = c + d*house by least squares."""
    refs = anchor_sites(sites)
    m = refs.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_sites"),
        F.avg("house").alias("mh"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.var_pop("house").alias("vh"),
        F.covar_pop("house", "x").alias("chx"),
        F.covar_pop("house", "y").alias("chy"),
        F.min("house").alias("min_house"),
        F.max("house").alias("max_house"),
    ).where(F.col("n_sites") >= min_houses)
    b = F.col("chx") / F.col("vh")
    d = F.col("chy") / F.col("vh")
    return m.select(
        *GROUP, "n_sites", "min_house", "max_house",
        b.alias("b"), (F.col("mx") - b * F.col("mh")).alias("a"),
        d.alias("d"), (F.col("my") - d * F.col("mh")).alias("c"),
    )


def street_position_model(t: TableSet, min_houses: int = MIN_MODEL_HOUSES) -> DataFrame:
    """Unmatched candidates placed by their street's fitted line, within its house-number range."""
    cands = unmatched_numbered(t)
    models = street_models(t.address_sites, min_houses)
    j = cands.join(models, GROUP).where(F.col("h").between(F.col("min_house"), F.col("max_house")))
    return j.select(
        "base_id",
        (F.col("a") + F.col("b") * F.col("h")).alias("x"),
        (F.col("c") + F.col("d") * F.col("h")).alias("y"),
        F.col("n_sites").cast("long").alias("n_sites"),
    )


def _usable_point(method: str, x: str, y: str) -> Column:
    """The rounded point as a struct with its method, or NULL when it can't be stored or has no x."""
    rx, ry = round_half_even_int(x), round_half_even_int(y)
    return F.when(rx.isNotNull() & ry.isNotNull() & (rx != 0), F.struct(F.lit(method).alias("method"), rx.alias("x"), ry.alias("y")))


def geocode_cascade(t: TableSet, max_edits: int = MAX_EDITS) -> DataFrame:
    """Every candidate with the first usable point of five methods: ``base_id, method, x, y``.

    In this order: the exact address point, the parcel centroid, the address
    point under its normalized key, that of a street spelled nearly alike, and
    the place between the street's neighbouring houses. Each later method only
    sees the candidates that are still without a point. Those that stay
    without have method ``none`` and no coordinates.
    """
    res = stored(resolution(t, extra_columns=ADDRESS_PARTS), "exact_points")
    exact = F.coalesce(
        F.when(F.col("a_hit"), _usable_point("address", "a_x", "a_y")),
        F.when(F.col("p_hit"), _usable_point("parcel", "p_x", "p_y")),
    )
    first = res.withColumn("point", exact)
    # Second-chance addresses are for keys that no site has, not for unusable points.
    left = first.where(F.col("point").isNull())
    misses = left.where(~F.col("a_hit"))
    normalized = stored(_normalized_matches(misses, t.address_sites), "normalized_points")
    fuzzy = _fuzzy_matches(misses.join(normalized.select("base_id"), "base_id", "left_anti"), t.address_sites, max_edits)
    between = _interpolated(numbered_houses(left.where(F.col("source") == "none")), t.address_sites)
    found = first
    for method, points in (("normalized", normalized), ("fuzzy", fuzzy), ("interpolated", between)):
        offer = points.select("base_id", _usable_point(method, "x", "y").alias("offer"))
        found = found.join(offer, "base_id", "left").withColumn("point", F.coalesce("point", "offer")).drop("offer")
    return found.select("base_id", F.coalesce("point.method", F.lit("none")).alias("method"), "point.x", "point.y")
