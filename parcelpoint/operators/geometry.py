"""Parcel geometry: area and centroid of the union of a parcel's polygons.

A parcel may have several polygon rows (pieces) that are disjoint, touch or
overlap, and exact copies of a piece under new ids. Its location is the
area-weighted centroid of the *union*, so overlapping area counts once.
Only area and first moments of the union are needed, never its outline,
and those are computed with DataFrame operations:

* Parcels with a single polygon row (the common case) are measured while
  the table is read, by shoelace sums; only numbers are shuffled for them.
* Exact copies of a piece count once, and are measured like a single one.
* Parcels with several distinct pieces use a vertical-slab sweep. Between
  consecutive x breakpoints (vertices and edge crossings) no two edges
  cross, so the edges spanning a slab are ordered by height and a running
  sum of edge weights (+1 for a lower boundary, -1 for an upper one) gives
  the coverage depth above each edge. A change between depth 0 and a
  positive depth marks a boundary of the union, and the trapezoids under
  those edges add up to the union's area and moments.

Work is keyed by (parcel, x bucket), with the bucket count growing with a
parcel's vertex count, so a parcel with very many pieces is spread over
many tasks instead of one. Edge crossings are found by an equi-join on
(parcel, x bucket, y bucket) cells. Coordinates are shifted to a
per-parcel origin to keep rounding error small.

Polygons are expected to be valid: holes inside their shell and not
overlapping each other; ring winding may be either way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpoint.operators.util import broadcast_if_small, stored

# Polygons (and rings) with an area below this are treated as having none.
ZERO_AREA = 1e-9

# Target number of vertices per x bucket of a multi-piece parcel.
VERTICES_PER_BUCKET = 256

# Largest set of parcels with several pieces that is broadcast to pick their polygons.
SEVERAL_BROADCAST_PINS = 1_000_000

# Parcels with more pieces than this are never approximated: bounding their
# overlaps sorts all pieces of a parcel in one task.
APPROXIMATED_PIECES = 10_000

# Distance within which a point counts as on a polygon's boundary.
BOUNDARY_TOLERANCE = 1e-9


_RING_OK = (
    "r IS NOT NULL AND size(r) >= 4 "
    "AND forall(r, v -> v IS NOT NULL AND v.x IS NOT NULL AND v.y IS NOT NULL) "
    "AND r[0].x = r[size(r) - 1].x AND r[0].y = r[size(r) - 1].y"
)


def usable_cond() -> Column:
    """A row is usable when pin and rings are present, no coordinate is NULL and every ring is closed with 4+ vertices."""
    return F.coalesce(
        F.col("pin").isNotNull()
        & F.col("rings").isNotNull()
        & (F.size("rings") > 0)
        & F.expr(f"forall(rings, r -> {_RING_OK})"),
        F.lit(False),
    )


def usable_shapes(shapes: DataFrame) -> DataFrame:
    """Rows whose polygon can be measured; other rows are ignored by the union."""
    return shapes.where(usable_cond())


def _edges_sql(ox: str, oy: str) -> str:
    """Edges of ring ``r`` in coordinates relative to (ox, oy).

    Elements are read by index from the stored ring, never from a derived
    array, so the optimizer cannot inline an O(n) array into an O(n) loop.
    """
    return (
        "transform(sequence(0, size(r) - 2), i -> named_struct("
        f"'x1', r[i].x - {ox}, 'y1', r[i].y - {oy}, 'x2', r[i + 1].x - {ox}, 'y2', r[i + 1].y - {oy}))"
    )


def _ring_sums_sql(ox: str, oy: str) -> str:
    """Shoelace sums of ring ``r`` around (ox, oy): twice the signed area, six times the signed first moments."""
    return f"""aggregate({_edges_sql(ox, oy)}, named_struct('a2', 0D, 'mx6', 0D, 'my6', 0D),
  (acc, e) -> named_struct(
    'a2', acc.a2 + (e.x1 * e.y2 - e.x2 * e.y1),
    'mx6', acc.mx6 + (e.x1 + e.x2) * (e.x1 * e.y2 - e.x2 * e.y1),
    'my6', acc.my6 + (e.y1 + e.y2) * (e.x1 * e.y2 - e.x2 * e.y1)))"""


# Relative to the parcel origin, columns ox and oy.
_LOCAL_EDGES = _edges_sql("ox", "oy")
_RING_SUMS = _ring_sums_sql("ox", "oy")

# The same three sums for a whole polygon around its first vertex: the first
# ring counts as positive, later ones as negative, whatever their winding.
_POLYGON_SUMS = f"""aggregate(
  transform(rings, (r, k) -> named_struct('k', k, 's', {_ring_sums_sql("rings[0][0].x", "rings[0][0].y")})),
  named_struct('a2', 0D, 'mx6', 0D, 'my6', 0D),
  (acc, q) -> named_struct(
    'a2', acc.a2 + q.s.a2 * {{f}}, 'mx6', acc.mx6 + q.s.mx6 * {{f}}, 'my6', acc.my6 + q.s.my6 * {{f}}))""".replace(
    "{f}", f"(CASE WHEN abs(q.s.a2) < {2 * ZERO_AREA} THEN 0D WHEN q.k = 0 THEN signum(q.s.a2) ELSE -signum(q.s.a2) END)"
)


def measured_pieces(shapes: DataFrame) -> DataFrame:
    """Area, centroid and bounding box of each usable polygon row, computed while it is read.

    Columns: pin, piece_id (equal for exact copies), area, x, y, min_x, min_y,
    max_x, max_y. x and y are NULL without area.
    """
    return usable_shapes(shapes).select(
        "pin",
        F.xxhash64("rings").alias("piece_id"),
        F.expr("rings[0][0]").alias("v"),
        F.expr(_POLYGON_SUMS).alias("s"),
        F.expr("array_min(transform(flatten(rings), v -> v.x))").alias("min_x"),
        F.expr("array_min(transform(flatten(rings), v -> v.y))").alias("min_y"),
        F.expr("array_max(transform(flatten(rings), v -> v.x))").alias("max_x"),
        F.expr("array_max(transform(flatten(rings), v -> v.y))").alias("max_y"),
    ).groupBy("pin", "piece_id").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in ("v", "s", "min_x", "min_y", "max_x", "max_y")],
    )


def _pieces_with_origin(shapes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct usable pieces with their parcel's origin, and per-parcel statistics.

    Exact copies of a piece are merged first (``copies`` keeps their number);
    they cannot change the union.
    """
    usable = usable_shapes(shapes).select(
        "pin",
        "rings",
        F.expr("array_min(transform(flatten(rings), v -> v.x))").alias("minx"),
        F.expr("array_min(transform(flatten(rings), v -> v.y))").alias("miny"),
        F.expr("array_max(transform(flatten(rings), v -> v.x))").alias("maxx"),
        F.expr("array_max(transform(flatten(rings), v -> v.y))").alias("maxy"),
        F.expr("size(flatten(rings))").alias("nv"),
    )
    uniq = usable.groupBy("pin", "rings").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("minx").alias("minx"),
        F.first("miny").alias("miny"),
        F.first("maxx").alias("maxx"),
        F.first("maxy").alias("maxy"),
        F.first("nv").alias("nv"),
    )
    stats = uniq.groupBy("pin").agg(
        F.sum("copies").alias("pieces"),
        F.count(F.lit(1)).alias("n_uniq"),
        F.min("minx").alias("ox"),
        F.min("miny").alias("oy"),
        F.max("maxx").alias("max_x"),
        F.max("maxy").alias("max_y"),
        F.sum("nv").alias("n_vertices"),
    )
    pieces = uniq.join(stats.select("pin", "ox", "oy", "max_x", "max_y", "n_uniq", "n_vertices"), "pin").withColumn(
        "piece_id", F.xxhash64("rings")
    )
    return pieces, stats


def _ring_rows(pieces: DataFrame) -> DataFrame:
    """One row per ring with its local coordinates, shoelace sums and orientation factor.

    The factor turns every shell counter-clockwise and every hole clockwise;
    rings without area get 0 and drop out.
    """
    # The sums are computed inside the generator, whose outputs are
    # materialized once; as a projection they would be re-evaluated by every
    # filter the optimizer pushes below it.
    per_ring = f"transform(rings, (r, ring_idx) -> named_struct('ring_idx', ring_idx, 'r', r, 's', {_RING_SUMS}))"
    rings = pieces.select(
        "pin", "piece_id", "copies", "ox", "oy", "max_x", "max_y", "n_uniq", "n_vertices", "miny", "maxy",
        F.inline(F.expr(per_ring)),
    )
    rings = rings.select("*", "s.a2", "s.mx6", "s.my6").drop("s")
    factor = (
        F.when(F.abs("a2") < 2 * ZERO_AREA, F.lit(0.0))
        .when(F.col("ring_idx") == 0, F.signum("a2"))
        .otherwise(-F.signum("a2"))
    )
    return rings.withColumn("f", factor)


def _edges(rings: DataFrame) -> DataFrame:
    """Non-vertical edges of multi-piece parcels, left to right, with weight +1 (lower) or -1 (upper)."""
    segs = rings.where((F.col("n_uniq") > 1) & (F.col("f") != 0)).select(
        "pin", "piece_id", "max_x", "max_y", "ox", "oy", "n_vertices", "f",
        F.explode(F.expr(_LOCAL_EDGES)).alias("e"),
    ).where(F.col("e.x1") != F.col("e.x2"))
    left_first = F.col("e.x1") < F.col("e.x2")
    return segs.select(
        "pin", "piece_id", "n_vertices",
        (F.col("max_x") - F.col("ox")).alias("ext_x"),
        (F.col("max_y") - F.col("oy")).alias("ext_y"),
        F.when(left_first, F.col("e.x1")).otherwise(F.col("e.x2")).alias("xl"),
        F.when(left_first, F.col("e.y1")).otherwise(F.col("e.y2")).alias("yl"),
        F.when(left_first, F.col("e.x2")).otherwise(F.col("e.x1")).alias("xr"),
        F.when(left_first, F.col("e.y2")).otherwise(F.col("e.y1")).alias("yr"),
        (F.col("f") * F.when(left_first, 1.0).otherwise(-1.0)).alias("w"),
    )


def _height(x: Column) -> Column:
    """Height of an edge at ``x`` (linear interpolation between its ends; edges are never vertical)."""
    return F.col("yl") + F.try_divide((x - F.col("xl")) * (F.col("yr") - F.col("yl")), F.col("xr") - F.col("xl"))


def _bucketed(edges: DataFrame) -> DataFrame:
    """Edges split at x-bucket boundaries: one row per (edge, bucket) with its clipped x range."""
    nb = F.greatest(F.lit(1), F.ceil(F.col("n_vertices") / VERTICES_PER_BUCKET)).cast("int")
    bw = F.col("ext_x") / F.col("nb")
    edges = edges.withColumn("nb", nb).withColumn("bw", bw)
    first = F.least(F.floor(F.col("xl") / F.col("bw")), F.col("nb") - 1).cast("int")
    last = F.least(F.ceil(F.col("xr") / F.col("bw")) - 1, F.col("nb") - 1).cast("int")
    out = edges.withColumn("xb", F.explode(F.sequence(F.greatest(first, F.lit(0)), F.greatest(last, F.lit(0)))))
    lo = F.col("xb") * F.col("bw")
    hi = F.when(F.col("xb") == F.col("nb") - 1, F.col("ext_x")).otherwise((F.col("xb") + 1) * F.col("bw"))
    out = out.withColumn("cx0", F.greatest(F.col("xl"), lo)).withColumn("cx1", F.least(F.col("xr"), hi))
    return out.where(F.col("cx0") < F.col("cx1"))


def _crossing_xs(pieces: DataFrame) -> DataFrame:
    """x of every point where edges of different pieces cross inside both, per (pin, xb).

    Edges meet only if they share a (pin, x bucket, y bucket) cell, so the
    self-join is an equi-join on that cell and stays near-linear.
    """
    eps = 1e-9
    nyb = F.col("nb")
    bh = F.col("ext_y") / nyb
    ya = _height(F.col("cx0"))
    yb = _height(F.col("cx1"))
    cells = pieces.withColumn("ylo", F.least(ya, yb) - eps).withColumn("yhi", F.greatest(ya, yb) + eps)
    first = F.greatest(F.lit(0), F.least(F.floor(F.col("ylo") / bh), nyb - 1)).cast("int")
    last = F.greatest(F.lit(0), F.least(F.floor(F.col("yhi") / bh), nyb - 1)).cast("int")
    cells = cells.withColumn(
        "yb", F.explode(F.when(bh > 0, F.sequence(first, last)).otherwise(F.array(F.lit(0))))
    ).select("pin", "xb", "yb", "piece_id", "xl", "yl", "xr", "yr", "cx0", "cx1", "ylo", "yhi")
    a = cells.alias("a")
    b = cells.alias("b")
    pairs = a.join(
        b,
        (F.col("a.pin") == F.col("b.pin"))
        & (F.col("a.xb") == F.col("b.xb"))
        & (F.col("a.yb") == F.col("b.yb"))
        & (F.col("a.piece_id") < F.col("b.piece_id"))
        & (F.col("a.cx0") < F.col("b.cx1"))
        & (F.col("b.cx0") < F.col("a.cx1"))
        & (F.col("a.ylo") <= F.col("b.yhi"))
        & (F.col("b.ylo") <= F.col("a.yhi")),
    )
    rx = F.col("a.xr") - F.col("a.xl")
    ry = F.col("a.yr") - F.col("a.yl")
    sx = F.col("b.xr") - F.col("b.xl")
    sy = F.col("b.yr") - F.col("b.yl")
    qpx = F.col("b.xl") - F.col("a.xl")
    qpy = F.col("b.yl") - F.col("a.yl")
    den = rx * sy - ry * sx
    t = F.try_divide(qpx * sy - qpy * sx, den)
    u = F.try_divide(qpx * ry - qpy * rx, den)
    x = F.col("a.xl") + t * rx
    crossings = pairs.where(den != 0).select(
        F.col("a.pin").alias("pin"), F.col("a.xb").alias("xb"), t.alias("t"), u.alias("u"), x.alias("x"),
        F.greatest(F.col("a.cx0"), F.col("b.cx0")).alias("lo"),
        F.least(F.col("a.cx1"), F.col("b.cx1")).alias("hi"),
    )
    return crossings.where(
        (F.col("t") > 0) & (F.col("t") < 1) & (F.col("u") > 0) & (F.col("u") < 1)
        & (F.col("x") > F.col("lo")) & (F.col("x") < F.col("hi"))
    ).select("pin", "xb", "x")


def _slab_sums(rings: DataFrame) -> DataFrame:
    """Area and moment sums of the union of multi-piece parcels, by slab sweep."""
    pieces = _bucketed(_edges(rings))
    breaks = (
        pieces.select("pin", "xb", F.explode(F.array("cx0", "cx1")).alias("x"))
        .unionByName(_crossing_xs(pieces))
        .distinct()
    )
    by_bucket = Window.partitionBy("pin", "xb").orderBy("x")
    slabs = breaks.withColumn("x1", F.lead("x").over(by_bucket)).where(F.col("x1").isNotNull()).select(
        "pin", "xb", F.col("x").alias("x0"), "x1"
    )
    spans = pieces.join(
        slabs,
        ["pin", "xb"],
    ).where((F.col("x0") >= F.col("cx0")) & (F.col("x1") <= F.col("cx1")))
    spans = spans.select(
        "pin", "xb", "x0", "x1", "w", _height(F.col("x0")).alias("ya"), _height(F.col("x1")).alias("yb")
    )
    up = Window.partitionBy("pin", "xb", "x0").orderBy(F.col("ya") + F.col("yb")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    depth = spans.withColumn("after", F.sum("w").over(up)).withColumn("before", F.col("after") - F.col("w"))
    s = (F.col("before") > 0.5).cast("double") - (F.col("after") > 0.5).cast("double")
    width = F.col("x1") - F.col("x0")
    ya, yb, x0, x1 = F.col("ya"), F.col("yb"), F.col("x0"), F.col("x1")
    return (
        depth.where(s != 0)
        .groupBy("pin")
        .agg(
            F.sum(s * width * (ya + yb)).alias("area2"),
            F.sum(s * width * (x0 * (2 * ya + yb) + x1 * (ya + 2 * yb))).alias("mx6"),
            F.sum(s * width * (ya * ya + ya * yb + yb * yb)).alias("my6"),
        )
    )


def _parcels(pieces: DataFrame) -> DataFrame:
    """Number of pieces and of distinct ones, bounding box and, for use where it is the only one, a piece of each parcel."""
    return pieces.groupBy("pin").agg(
        F.sum("copies").alias("pieces"),
        F.count(F.lit(1)).alias("n_uniq"),
        *[F.min(c).alias(c) for c in ("min_x", "min_y")],
        *[F.max(c).alias(c) for c in ("max_x", "max_y")],
        F.first("v").alias("v"),
        F.first("s").alias("s"),
    )


def _swept(shapes: DataFrame, pins: DataFrame) -> DataFrame:
    """Sums of the slab sweep for the parcels ``pins``, all of several distinct pieces."""
    picked = shapes.join(broadcast_if_small(pins, SEVERAL_BROADCAST_PINS), "pin", "left_semi")
    return _slab_sums(_ring_rows(_pieces_with_origin(picked)[0]))


def union_moments(shapes: DataFrame) -> DataFrame:
    """Per parcel with a usable piece: pieces, union area, centroid and bounding box.

    Columns: pin, pieces, area, x, y, min_x, min_y, max_x, max_y.
    x and y are NULL when the union has no area.
    """
    parcels = stored(_parcels(measured_pieces(shapes)), "parcels")
    swept = _swept(shapes, parcels.where("n_uniq > 1").select("pin"))
    one = F.col("n_uniq") == 1
    out = parcels.join(swept, "pin", "left").withColumns(
        {
            "ox": F.when(one, F.col("v.x")).otherwise(F.col("min_x")),
            "oy": F.when(one, F.col("v.y")).otherwise(F.col("min_y")),
            **{c: F.when(one, F.col(f"s.{m}")).otherwise(F.col(c)) for c, m in (("area2", "a2"), ("mx6", "mx6"), ("my6", "my6"))},
        }
    )
    area2 = F.coalesce(F.col("area2"), F.lit(0.0))
    positive = area2 / 2 >= ZERO_AREA
    return out.select(
        "pin",
        "pieces",
        F.when(positive, area2 / 2).otherwise(F.lit(0.0)).alias("area"),
        F.when(positive, F.col("ox") + F.try_divide(F.col("mx6"), 3 * area2)).alias("x"),
        F.when(positive, F.col("oy") + F.try_divide(F.col("my6"), 3 * area2)).alias("y"),
        "min_x",
        "min_y",
        "max_x",
        "max_y",
    )


def approximate_points(shapes: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """As :func:`parcel_points`, with x and y each at most ``tolerance`` away from the exact centroid.

    The centroid of all distinct pieces together, overlaps counted as often
    as they are covered, needs no union. With total area A and at most E of
    it counted too often, it lies within E / A times the parcel's extent of
    the union's. E is bounded by how far each piece's box reaches into the
    box around the pieces that start left of it. Only parcels for which that
    bound exceeds the tolerance are swept.
    """
    pieces = stored(measured_pieces(shapes), "parcel_pieces")
    parcels = _parcels(pieces)
    area2 = F.col("s.a2")
    box = pieces.join(parcels.where(F.col("n_uniq") <= APPROXIMATED_PIECES).select("pin"), "pin", "left_semi")
    earlier = Window.partitionBy("pin").orderBy("min_x", "piece_id").rowsBetween(Window.unboundedPreceding, -1)
    shared_x = F.least("max_x", F.max("max_x").over(earlier)) - F.col("min_x")
    shared_y = F.least("max_y", F.max("max_y").over(earlier)) - F.greatest("min_y", F.min("min_y").over(earlier))
    first = F.row_number().over(Window.partitionBy("pin").orderBy("min_x", "piece_id")) == 1
    reach = F.when(first, F.lit(0.0)).otherwise(F.greatest(shared_x, F.lit(0.0)) * F.greatest(shared_y, F.lit(0.0)))
    # Moments around a vertex of the parcel's own pieces would differ from piece
    # to piece, so each piece enters with its centroid, weighted by its area.
    sums = (
        box.withColumn("twice", F.least(reach, area2 / 2))
        .groupBy("pin")
        .agg(
            F.sum(area2 / 2).alias("area"),
            F.sum("twice").alias("twice"),
            F.sum(F.col("v.x") * area2 / 2 + F.col("s.mx6") / 6).alias("mx"),
            F.sum(F.col("v.y") * area2 / 2 + F.col("s.my6") / 6).alias("my"),
            F.greatest(F.max("max_x") - F.min("min_x"), F.max("max_y") - F.min("min_y")).alias("extent"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    near = (F.col("twice") * F.col("extent") <= tolerance * 0.99 * F.col("area")) & ((F.col("n") == 1) | (F.col("area") > 1e3 * ZERO_AREA))
    settled = stored(
        sums.where(near).select(
            "pin",
            (F.col("area") >= ZERO_AREA).alias("has_area"),
            F.try_divide("mx", "area").alias("x"),
            F.try_divide("my", "area").alias("y"),
        ),
        "settled_parcels",
    )
    rest = stored(pieces.select("pin").distinct().join(settled, "pin", "left_anti"), "unsettled_parcels")
    swept = _swept(shapes, rest).join(parcels.select("pin", "min_x", "min_y"), "pin").where(F.col("area2") / 2 >= ZERO_AREA)
    exact = swept.select(
        "pin",
        (F.col("min_x") + F.col("mx6") / (3 * F.col("area2"))).alias("x"),
        (F.col("min_y") + F.col("my6") / (3 * F.col("area2"))).alias("y"),
    )
    return settled.where("has_area").select("pin", "x", "y").unionByName(exact)


def parcel_union(shapes: DataFrame) -> DataFrame:
    """Per parcel: number of usable pieces and area of their union."""
    return union_moments(shapes).select("pin", "pieces", "area")


def parcel_centroid(shapes: DataFrame) -> DataFrame:
    """Per parcel: union area and area-weighted centroid (NULL without area)."""
    return union_moments(shapes).select("pin", "area", "x", "y")


def parcel_points(shapes: DataFrame) -> DataFrame:
    """One centroid per parcel whose union has positive area."""
    return union_moments(shapes).where(F.col("x").isNotNull()).select("pin", "x", "y")


def parcel_extent(shapes: DataFrame) -> DataFrame:
    """Bounding box of each parcel's usable polygons."""
    return _parcels(measured_pieces(shapes)).select("pin", "min_x", "min_y", "max_x", "max_y")


def polygon_area_expr(rings: str = "rings") -> Column:
    """Area of one polygon row: its first ring minus its later rings, either winding."""
    ring_area = (
        "abs(aggregate(sequence(0, size(r) - 2), 0D, (acc, i) -> acc + "
        "((r[i].x - r[0].x) * (r[i + 1].y - r[0].y) - (r[i + 1].x - r[0].x) * (r[i].y - r[0].y)))) / 2"
    )
    return F.expr(
        f"aggregate(transform({rings}, (r, k) -> CASE WHEN k = 0 THEN {ring_area} ELSE -({ring_area}) END), 0D, "
        "(acc, a) -> acc + a)"
    )


def parcel_overlap_area(shapes: DataFrame) -> DataFrame:
    """Multi-piece parcels: summed piece areas, union area and their difference."""
    sums = usable_shapes(shapes).groupBy("pin").agg(F.sum(polygon_area_expr()).alias("sum_area"))
    union = parcel_union(shapes).where(F.col("pieces") >= 2)
    return union.join(sums, "pin").select(
        "pin",
        "pieces",
        "sum_area",
        F.col("area").alias("union_area"),
        (F.col("sum_area") - F.col("area")).alias("overlap_area"),
    )


def centroid_outside_parcel(shapes: DataFrame) -> DataFrame:
    """Parcels whose centroid lies neither inside nor on the boundary of their union.

    The point is tested against every ring by ray crossing and boundary
    distance; a piece contains it when its shell does and no hole strictly
    does. All steps are per-key aggregations.
    """
    cents = parcel_centroid(shapes).where(F.col("x").isNotNull()).select(
        "pin", F.col("x").alias("px"), F.col("y").alias("py")
    )
    usable = usable_shapes(shapes).select("pin", "shape_id", F.posexplode("rings").alias("ring_idx", "r"))
    # Vertices relative to the tested point keep the arithmetic small.
    edges = usable.join(cents, "pin").select(
        "pin", "shape_id", "ring_idx", "px", "py",
        F.explode(F.expr("transform(sequence(0, size(r) - 2), i -> named_struct("
                         "'x1', r[i].x - px, 'y1', r[i].y - py, 'x2', r[i + 1].x - px, 'y2', r[i + 1].y - py))")).alias("e"),
    )
    x1, y1, x2, y2 = (F.col(f"e.{c}") for c in ("x1", "y1", "x2", "y2"))
    crosses = ((y1 > 0) != (y2 > 0)) & (0 < x1 + F.try_divide((0 - y1) * (x2 - x1), y2 - y1))
    dx, dy = x2 - x1, y2 - y1
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.try_divide(-(x1 * dx + y1 * dy), len2)))).otherwise(0.0)
    dist = F.sqrt((x1 + t * dx) ** 2 + (y1 + t * dy) ** 2)
    per_ring = edges.groupBy("pin", "shape_id", "ring_idx").agg(
        (F.sum(crosses.cast("int")) % 2 == 1).alias("odd"),
        F.bool_or(dist <= BOUNDARY_TOLERANCE).alias("on_edge"),
    )
    per_piece = per_ring.groupBy("pin", "shape_id").agg(
        F.bool_or((F.col("ring_idx") == 0) & (F.col("odd") | F.col("on_edge"))).alias("in_shell"),
        F.bool_or((F.col("ring_idx") > 0) & F.col("odd") & ~F.col("on_edge")).alias("in_hole"),
    )
    inside = per_piece.groupBy("pin").agg(F.bool_or(F.col("in_shell") & ~F.col("in_hole")).alias("inside"))
    return (
        cents.join(inside, "pin", "left")
        .where(~F.coalesce(F.col("inside"), F.lit(False)))
        .select("pin", F.col("px").alias("x"), F.col("py").alias("y"))
    )


def parcel_interior_points(shapes: DataFrame) -> DataFrame:
    """A point inside each parcel with area: the centroid when it lies inside, else an interior point.

    The interior point lies on the horizontal line through the middle of
    the largest piece's height, which always crosses that piece. Along the
    line, edge crossings ordered by x with a running sum of their weights
    give the covered intervals of the union; the midpoint of the widest one
    is returned. Columns: pin, x, y, source ('centroid' or 'interior').
    """
    cents = parcel_centroid(shapes).where(F.col("x").isNotNull())
    outside = centroid_outside_parcel(shapes).select("pin", F.lit(True).alias("_out"))
    cents = cents.join(outside, "pin", "left")
    pieces, _ = _pieces_with_origin(shapes)
    rings = _ring_rows(pieces)
    areas = rings.groupBy("pin", "piece_id").agg(
        F.sum(F.col("f") * F.col("a2")).alias("a2"), F.first("miny").alias("miny"), F.first("maxy").alias("maxy")
    )
    line = areas.groupBy("pin").agg(F.max(F.struct("a2", "miny", "maxy")).alias("b")).select(
        "pin", ((F.col("b.miny") + F.col("b.maxy")) / 2).alias("y0")
    )
    edges = rings.where(F.col("f") != 0).join(line, "pin").select(
        "pin", "f", "y0", "ox", "oy", F.explode(F.expr(_LOCAL_EDGES)).alias("e")
    )
    ly = F.col("y0") - F.col("oy")
    y1, y2, x1, x2 = F.col("e.y1"), F.col("e.y2"), F.col("e.x1"), F.col("e.x2")
    crossing = edges.where((y1 > ly) != (y2 > ly)).select(
        "pin",
        "y0",
        (F.col("ox") + x1 + F.try_divide((ly - y1) * (x2 - x1), y2 - y1)).alias("x"),
        (F.col("f") * F.when(y2 < y1, 1.0).otherwise(-1.0)).alias("w"),
    )
    along = Window.partitionBy("pin").orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nxt = Window.partitionBy("pin").orderBy("x")
    spans = crossing.withColumn("depth", F.sum("w").over(along)).withColumn("x_next", F.lead("x").over(nxt))
    covered = spans.where((F.col("depth") > 0.5) & F.col("x_next").isNotNull())
    best = covered.groupBy("pin").agg(
        F.max(F.struct((F.col("x_next") - F.col("x")).alias("width"), ((F.col("x") + F.col("x_next")) / 2).alias("mx"),
                       "y0")).alias("b")
    )
    out = cents.join(best, "pin", "left")
    inside = F.col("_out").isNull()
    return out.select(
        "pin",
        F.when(inside, F.col("x")).otherwise(F.col("b.mx")).alias("x"),
        F.when(inside, F.col("y")).otherwise(F.col("b.y0")).alias("y"),
        F.when(inside, F.lit("centroid")).otherwise(F.lit("interior")).alias("source"),
    )
