"""Data-quality checks of the permit and GIS tables.

Validators return one row per offending record with the sorted names of
its issues; the records themselves still flow into geocoding, and a job
writes the issue rows to a quarantine table for staff to fix. Audits and
profiles count references that point at nothing, repeated rows, unknown
codes, heavily used parcel numbers and ambiguous address keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpoint.functions.keys import permit_key, site_key
from parcelpoint.functions.numbers import round_half_even_int
from parcelpoint.operators.geometry import ZERO_AREA, polygon_area_expr
from parcelpoint.operators.permits import has_parcel_cond
from parcelpoint.operators.sites import keyed_valid_sites
from parcelpoint.operators.util import broadcast_if_small

# Unit values that read as a street direction and collide with direction keys.
DIRECTIONS = ("N", "S", "E", "W", "NE", "NW", "SE", "SW")

# Share of permits above which a parcel number is reported as heavily used.
HEAVY_SHARE = 0.005


def _blank(c: str) -> Column:
    return ~F.coalesce(F.length(F.trim(F.col(c))) > 0, F.lit(False))


def issues_column(checks: dict[str, Column]) -> Column:
    """Sorted names of the checks that hold (NULL conditions count as not holding)."""
    flagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()]
    return F.array_sort(F.array_compact(F.array(*flagged)))


def _with_issues(df: DataFrame, key_cols: list[str], checks: dict[str, Column]) -> DataFrame:
    return df.select(*key_cols, issues_column(checks).alias("issues")).where(F.size("issues") > 0)


def validate_permits(permits: DataFrame) -> DataFrame:
    """Permits with problems that block or distort geocoding: ``base_id, issues``."""
    geocoded = F.col("geocoded_at").isNotNull()
    checks = {
        "blank_parcel": _blank("parcel_no"),
        "padded_parcel": ~_blank("parcel_no")
        & (F.col("parcel_no").startswith(" ") | F.col("parcel_no").endswith(" ")),
        "no_number": _blank("addr_number"),
        "no_street": _blank("street"),
        "no_city": _blank("city"),
        "blank_zip": _blank("zip"),
        "zip_format": ~_blank("zip") & ~F.col("zip").rlike(r"^[0-9]{5}\z"),
        "half_state": (~geocoded & F.col("x").isNotNull()) | (geocoded & F.col("x").isNull()),
    }
    return _with_issues(permits, ["base_id"], checks)


def validate_address_sites(sites: DataFrame) -> DataFrame:
    """Address points with missing key parts or unusable coordinates: ``object_id, issues``."""
    unit = F.trim(F.col("unit"))
    checks = {
        "no_key": site_key().isNull(),
        "null_x": F.col("x").isNull(),
        "null_y": F.col("y").isNull(),
        "zero_x": F.col("x") == 0,
        "out_of_range": (F.col("x").isNotNull() & round_half_even_int("x").isNull())
        | (F.col("y").isNotNull() & round_half_even_int("y").isNull()),
        "blank_unit": F.col("unit").isNotNull() & (F.length(unit) == 0),
        "unit_is_direction": unit.isin(*DIRECTIONS),
    }
    return _with_issues(sites, ["object_id"], checks)


def validate_parcel_shapes(shapes: DataFrame) -> DataFrame:
    """Parcel polygons with structural defects: ``shape_id, pin, issues``.

    Rows without issues are usable. A ring that is itself NULL counts as a
    missing coordinate.
    """
    null_rings = F.col("rings").isNull() | (F.size("rings") == 0)
    null_coord = F.expr(
        "exists(rings, r -> r IS NULL OR exists(r, v -> v IS NULL OR v.x IS NULL OR v.y IS NULL))"
    )
    short = F.expr("exists(rings, r -> r IS NOT NULL AND size(r) < 4)")
    open_ring = F.expr("exists(rings, r -> r IS NOT NULL AND size(r) > 0 AND NOT (r[0] <=> r[size(r) - 1]))")
    ring_issue = null_rings | F.coalesce(null_coord | short | open_ring, F.lit(False))
    checks = {
        "null_pin": F.col("pin").isNull(),
        "null_rings": null_rings,
        "null_coordinate": null_coord,
        "short_ring": short,
        "open_ring": open_ring,
        "zero_area": F.when(~ring_issue, polygon_area_expr() < ZERO_AREA),
    }
    return _with_issues(shapes, ["shape_id", "pin"], checks)


def stored_state_audit(permits: DataFrame) -> DataFrame:
    """Permits whose stored geocoding state a correct write-back never leaves: ``base_id, issues``."""
    geocoded = F.col("geocoded_at").isNotNull()
    expected = F.when(F.col("address_x") != 0, F.bround("address_x", 0)).otherwise(F.bround("parcel_x", 0))
    checks = {
        "x_without_time": F.col("x").isNotNull() & ~geocoded,
        "time_without_x": geocoded & F.col("x").isNull(),
        "zero_x_stored": geocoded & (F.col("x") == 0),
        "x_not_from_pair": geocoded
        & F.col("x").isNotNull()
        & F.col("address_x").isNotNull()
        & F.col("parcel_x").isNotNull()
        & (F.col("x").cast("double") != expected),
        "missing_fingerprint": geocoded & (F.col("geocoded_parcel").isNull() | F.col("geocoded_address").isNull()),
    }
    return _with_issues(permits, ["base_id"], checks)


def _orphans(rows: DataFrame, key: str, known: DataFrame, name: str) -> DataFrame:
    """Rows whose ``key`` is not in ``known``; counted per key first, so a hot key is one row in the join."""
    missing = rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).join(known, key, "left_anti")
    return missing.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("n")).select(F.lit(name).alias("check"), "n")


def orphan_references(
    permits: DataFrame,
    master: DataFrame,
    assoc: DataFrame,
    inspections: DataFrame,
    codes: DataFrame,
    shapes: DataFrame,
) -> DataFrame:
    """Five rows counting references that point at nothing (repeated rows counted each time)."""
    ids = permits.select("base_id")
    pins = shapes.where(F.col("pin").isNotNull()).select(F.col("pin").alias("parcel_no"))
    checks = [
        _orphans(master, "base_id", ids, "master_without_permit"),
        _orphans(assoc, "base_id", ids, "assoc_without_permit"),
        _orphans(inspections, "permit_no", assoc.select("permit_no"), "inspection_without_permit"),
        _orphans(inspections, "inspection_code", codes.select("inspection_code"), "inspection_unknown_code"),
        _orphans(permits.where(has_parcel_cond()), "parcel_no", pins, "parcel_without_shape"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def inspection_duplicates(inspections: DataFrame) -> DataFrame:
    """Inspection rows that occur more than once, with their number of copies (NULLs equal)."""
    cols = ["insp_req_id", "permit_no", "inspection_code", "result", "requested_at"]
    return inspections.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def unknown_inspection_codes(inspections: DataFrame, codes: DataFrame) -> DataFrame:
    """Codes used on requests but missing from the code table, with rows and distinct permits."""
    known = broadcast_if_small(codes.select("inspection_code"), 100_000)
    unknown = inspections.join(known, "inspection_code", "left_anti")
    return unknown.groupBy("inspection_code").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("permit_no").alias("permits")
    )


def inspection_result_summary(inspections: DataFrame, codes: DataFrame) -> DataFrame:
    """Requests per (code, result) with the code's final flag and type."""
    counts = inspections.groupBy("inspection_code", "result").agg(F.count(F.lit(1)).alias("n"))
    c = broadcast_if_small(codes.select("inspection_code", "is_final", "code_type"), 100_000)
    return counts.join(c, "inspection_code", "left").select("inspection_code", "result", "is_final", "code_type", "n")


def permits_per_parcel(permits: DataFrame) -> DataFrame:
    """Permits per non-blank parcel number (binary comparison)."""
    return permits.where(has_parcel_cond()).groupBy("parcel_no").agg(F.count(F.lit(1)).alias("n"))


def heavy_parcel_numbers(permits: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Parcel numbers used by at least ``share`` of the permits with a parcel number.

    Counts are aggregated map-side, so a parcel held by a large share of all
    permits adds one row per task to the shuffle; only the scalar total
    reaches the driver.
    """
    counts = permits_per_parcel(permits)
    total = permits.where(has_parcel_cond()).count()
    return counts.where(F.col("n") >= F.lit(share * total)).select("parcel_no", F.col("n").alias("approx_n"))


def approx_distinct_keys(permits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per city as stored, an estimate (HyperLogLog++) of the distinct permit keys."""
    return permits.groupBy("city").agg(
        F.approx_count_distinct(permit_key(), rsd).cast("double").alias("approx_keys")
    )


def address_key_ambiguity(sites: DataFrame) -> DataFrame:
    """Keys carried by several valid sites at different places, with the spread of those places."""
    keyed = keyed_valid_sites(sites)
    with_y = F.col("y").isNotNull()
    agg = keyed.groupBy("lookup_key").agg(
        F.count(F.lit(1)).alias("n_sites"),
        F.count_distinct(F.struct("x", "y")).alias("n_points"),
        F.count(F.when(with_y, 1)).alias("_ny"),
        F.min(F.when(with_y, F.col("x"))).alias("_x0"),
        F.max(F.when(with_y, F.col("x"))).alias("_x1"),
        F.min("y").alias("_y0"),
        F.max("y").alias("_y1"),
    )
    spread = F.when(
        F.col("_ny") >= 2, F.sqrt((F.col("_x1") - F.col("_x0")) ** 2 + (F.col("_y1") - F.col("_y0")) ** 2)
    ).otherwise(F.lit(0.0))
    return agg.where((F.col("n_sites") >= 2) & (F.col("n_points") >= 2)).select(
        "lookup_key", "n_sites", "n_points", spread.alias("spread")
    )


def unit_direction_collisions(sites: DataFrame, permits: DataFrame) -> DataFrame:
    """Sites whose unit reads as a direction, with the permits that carry the same key."""
    hits = sites.where(F.trim(F.col("unit")).isin(*DIRECTIONS)).select(
        "object_id", site_key().alias("lookup_key")
    ).where(F.col("lookup_key").isNotNull())
    per_key = permits.select(permit_key().alias("lookup_key")).groupBy("lookup_key").agg(
        F.count(F.lit(1)).alias("n_permits")
    )
    return hits.join(per_key, "lookup_key", "left").select(
        "object_id", "lookup_key", F.coalesce("n_permits", F.lit(0)).cast("long").alias("n_permits")
    )
