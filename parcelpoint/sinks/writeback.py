"""Write-back of resolved coordinates into a new permits snapshot.

The update is a join on ``base_id``: matching permits take the six
coordinates, both fingerprints and the run time from the update, even
where the update holds NULL; other permits are untouched and updates
without a matching permit add nothing. The result is written to a new
location, never over the snapshot it was computed from.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpoint.schemas import PERMIT_COLUMNS, UPDATES

def _from_update() -> dict[str, Column]:
    """Columns overwritten in a permits row that takes an update."""
    return {
        "x": F.col("u.x").cast("int"),
        "y": F.col("u.y").cast("int"),
        "address_x": F.col("u.address_x"),
        "address_y": F.col("u.address_y"),
        "parcel_x": F.col("u.parcel_x"),
        "parcel_y": F.col("u.parcel_y"),
        "geocoded_parcel": F.col("u.parcel_no"),
        "geocoded_address": F.col("u.lookup_key"),
        "geocoded_at": F.col("u.run_ts"),
    }


class DuplicateUpdates(ValueError):
    """An updates table holds more than one row for some ``base_id``."""


def run_timestamp(run_ts: str | _dt.datetime | None = None) -> Column:
    """The run time as a ``timestamp_ntz`` literal, fixed once so every output of a run agrees.

    ``None`` takes the current local time.
    """
    if run_ts is None:
        run_ts = _dt.datetime.now().replace(microsecond=0)
    if isinstance(run_ts, str):
        run_ts = _dt.datetime.fromisoformat(run_ts)
    return F.lit(run_ts.isoformat(sep=" ")).cast("timestamp_ntz")


def stage_updates(resolution: DataFrame) -> DataFrame:
    """Resolved candidates shaped into the nine-column updates table, x and y widened to double."""
    return resolution.where("resolved").select(
        "base_id",
        "parcel_no",
        "lookup_key",
        F.col("x").cast("double").alias("x"),
        F.col("y").cast("double").alias("y"),
        "address_x",
        "address_y",
        "parcel_x",
        "parcel_y",
    )


def stamp_updates(resolution: DataFrame, run_ts: str | _dt.datetime | None = None) -> DataFrame:
    """Fingerprints and time recorded for each resolved candidate."""
    return resolution.where("resolved").select(
        "base_id",
        F.col("parcel_no").alias("geocoded_parcel"),
        F.col("lookup_key").alias("geocoded_address"),
        run_timestamp(run_ts).alias("geocoded_at"),
    )


def check_unique_updates(updates: DataFrame) -> None:
    """Raise :class:`DuplicateUpdates` when ``updates`` repeats a ``base_id``."""
    dup = updates.groupBy("base_id").count().where("count > 1").limit(1).collect()
    if dup:
        raise DuplicateUpdates(f"updates hold {dup[0]['count']} rows for base_id {dup[0]['base_id']}")


def apply_updates(
    permits: DataFrame,
    updates: DataFrame,
    run_ts: str | _dt.datetime | None = None,
    check_unique: bool = True,
) -> DataFrame:
    """The permits snapshot with ``updates`` merged in; same rows, same columns.

    The old or new value is chosen by a match flag, not by ``coalesce``, so a
    NULL in an update is written as NULL.
    """
    if check_unique:
        check_unique_updates(updates)
    return _merged(permits, updates.withColumn("run_ts", run_timestamp(run_ts)), F.col("u.base_id").isNotNull())


def apply_dated_updates(permits: DataFrame, updates: DataFrame) -> DataFrame:
    """The permits snapshot with updates of several runs merged in, at most one per ``base_id``.

    Each update has the ``run_ts`` of the run that found it. A permit geocoded
    after that run keeps its values.
    """
    newer = F.coalesce(F.col("p.geocoded_at") > F.col("u.run_ts"), F.lit(False))
    return _merged(permits, updates, F.col("u.base_id").isNotNull() & ~newer)


def _merged(permits: DataFrame, updates: DataFrame, hit: Column) -> DataFrame:
    """``permits`` (as ``p``) taking the values of ``updates`` (as ``u``) where ``hit`` holds."""
    u = updates.select(*UPDATES.fieldNames(), "run_ts").alias("u")
    new = _from_update()
    cols = [F.when(hit, new[c]).otherwise(F.col(f"p.{c}")).alias(c) if c in new else F.col(f"p.{c}") for c in PERMIT_COLUMNS]
    return permits.alias("p").join(u, F.col("p.base_id") == F.col("u.base_id"), "left").select(*cols)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write a permits snapshot to a new location (fails if it exists)."""
    df.write.mode("errorifexists").parquet(path)
