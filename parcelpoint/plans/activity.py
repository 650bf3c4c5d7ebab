"""Where building activity is: located and active projects per square map tile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpoint.operators.inspections import finalled_permits
from parcelpoint.operators.projects import CUTOFF_YEAR, with_eligibility
from parcelpoint.sources.tables import TableSet

#: Tile sides in map units; each is a multiple of the first.
TILE_SIDES = (1000, 10_000, 100_000)


def permit_map_tiles(t: TableSet, sides: tuple[int, ...] = TILE_SIDES, cutoff_year: int = CUTOFF_YEAR) -> DataFrame:
    """Per tile side and tile with a located permit: its located projects, and how many of them are eligible.

    Permits are counted once, in the finest tiles; wider tiles add those up.
    """
    located = t.permits.where("x is not null and y is not null and x != 0").select("base_id", "x", "y")
    finalled = finalled_permits(t.inspections, t.inspection_codes)
    marked = with_eligibility(located, t.master_permits, t.assoc_permits, finalled, cutoff_year)
    fine = marked.groupBy(*(F.floor(F.col(c) / sides[0]).alias(f"fine_{c}") for c in "xy")).agg(
        F.count(F.lit(1)).alias("projects"), F.count_if("eligible").alias("active")
    )
    tiles = fine.withColumn("side", F.explode(F.array(*map(F.lit, sides))))
    place = (F.floor(F.col(f"fine_{c}") / (F.col("side") / sides[0])).alias(f"tile_{c}") for c in "xy")
    return tiles.groupBy("side", *place).agg(F.sum("projects").alias("projects"), F.sum("active").alias("active"))
