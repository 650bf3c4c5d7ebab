"""Append-only logs: rejected records and queued notifications."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpoint.sinks.attempts import read_parts, write_once

# Name recorded as the application in the rejects log.
APPLICATION = "permit_geocoder"


def reject_rows(resolution: DataFrame, application: str = APPLICATION) -> DataFrame:
    """One row per rejected candidate, naming why its chosen coordinates cannot be stored."""
    message = F.when(F.col("chosen_y").isNull(), F.lit("null_y")).otherwise(F.lit("out_of_range"))
    text = F.format_string(
        "permit %s: %s coordinates (%s, %s) cannot be stored as 32-bit integers",
        F.col("base_id"),
        F.col("source"),
        F.coalesce(F.col("chosen_x").cast("string"), F.lit("NULL")),
        F.coalesce(F.col("chosen_y").cast("string"), F.lit("NULL")),
    )
    return resolution.where("rejected").select(
        F.lit(application).alias("application"),
        text.alias("error_text"),
        message.alias("error_message"),
        F.col("source").alias("error_source"),
        "base_id",
    )


RUN_COLUMN = "run_id"


def run_id_for(folder: str) -> str:
    """A stable id for the run writing into ``folder`` (the same on every retry)."""
    return uuid.uuid5(uuid.NAMESPACE_URL, folder).hex


def append(df: DataFrame, path: str, run_id: str) -> None:
    """Add this run's rows to the log table at ``path``.

    Each run owns the part ``run_id=...``, written once: a retry of the
    same run finds its completed rows and adds nothing, and rows of other
    runs are never touched.
    """
    write_once(df, f"{path}/{RUN_COLUMN}={run_id}")


def read_log(spark, path: str) -> DataFrame | None:
    """Every run's rows of the log table at ``path`` (None when empty)."""
    return read_parts(spark, path, RUN_COLUMN)
