"""Which parcels a point lies in: a spatial join of points and polygons.

Each polygon is entered in a grid whose squares are at least as wide as its
bounding box, so it touches at most four of them, however large it is. Square
sides are powers of two; a point is looked up once for every side in use. Points
and boxes that share a square and overlap are then tested exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpoint.operators.geometry import usable_shapes

#: Sides of grid squares run from 2**0 to 2**MAX_LEVEL map units.
MAX_LEVEL = 31

# A ray to the right crosses the ring an odd number of times from inside it.
_IN_RING = """aggregate(sequence(0, size(r) - 2), false, (odd, i) -> odd != (
  (r[i].y > py) != (r[i + 1].y > py)
  AND coalesce(px < r[i].x + try_divide((py - r[i].y) * (r[i + 1].x - r[i].x), r[i + 1].y - r[i].y), false)))"""


def _square(value: Column | str) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.floor(value / F.pow(F.lit(2.0), F.col("level")))


def inside_cond() -> Column:
    """The point (px, py) lies in the polygon ``rings``: inside its shell and in none of its holes."""
    return F.expr(f"aggregate(transform(rings, r -> {_IN_RING}), named_struct('k', 0, 'inside', false), (acc, within) -> "
                  "named_struct('k', acc.k + 1, 'inside', if(acc.k = 0, within, acc.inside AND NOT within))).inside")


def parcels_at(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Distinct (id, pin) of the parcels with a usable polygon that holds a point.

    ``points`` has a unique ``id`` and present ``x`` and ``y``; ``shapes`` has
    unique ``shape_id``. Polygons travel only to the points in their bounding box.
    """
    every = F.flatten("rings")
    usable = usable_shapes(shapes)
    boxes = usable.select(
        "shape_id",
        F.array_min(F.transform(every, lambda v: v.x)).alias("x0"), F.array_max(F.transform(every, lambda v: v.x)).alias("x1"),
        F.array_min(F.transform(every, lambda v: v.y)).alias("y0"), F.array_max(F.transform(every, lambda v: v.y)).alias("y1"),
    )
    side = F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"), F.lit(1.0))
    boxes = boxes.withColumn("level", F.least(F.ceil(F.log2(side)), F.lit(MAX_LEVEL)).cast("int"))
    entered = (
        boxes.withColumn("sx", F.explode(F.sequence(_square("x0"), _square("x1"))))
        .withColumn("sy", F.explode(F.sequence(_square("y0"), _square("y1"))))
    )
    levels = [r.level for r in boxes.select("level").distinct().collect()]  # at most MAX_LEVEL + 1
    looked_up = (
        points.select("id", F.col("x").alias("px"), F.col("y").alias("py"), F.explode(F.array(*map(F.lit, levels)).cast("array<int>")).alias("level"))
        .withColumn("sx", _square("px")).withColumn("sy", _square("py"))
    )
    near = looked_up.join(entered, ["level", "sx", "sy"]).where("px between x0 and x1 and py between y0 and y1").select("id", "px", "py", "shape_id")
    return near.join(usable.select("shape_id", "pin", "rings"), "shape_id").where(inside_cond()).select("id", "pin").distinct()
