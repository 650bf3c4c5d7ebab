"""Shared pieces of the streaming jobs: sources, replay-safe batch folders, latest values."""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelpoint.sinks.attempts import completed, file_versions, part_numbers, read_parts, write_once
from parcelpoint.sinks.logs import append, read_log
from parcelpoint.sources.tables import typed_scan

BATCH_COLUMN = "batch_id"

#: So many new batch folders are merged into one table of newest values.
MERGE_AFTER = 20


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a one-file glob."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        return path[:-1] + f"[{path[-1]}]"
    return path


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files under ``path`` as a stream with a declared schema.

    The files there are checked first: one that lacks a column stops the stream
    with its name instead of being read as NULLs.
    """
    if spark.read.schema(schema).parquet(path).inputFiles():
        typed_scan(spark, path, schema)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def progress_folder(spark: SparkSession, folder: str, source: str, schema: T.StructType) -> str:
    """Where under ``folder`` the stream over ``source`` keeps its progress.

    New files continue it. A stream knows its files by path alone, so when one
    that was seen before has other content, everything starts anew in the next
    folder. Files that were taken away change nothing.
    """
    now = file_versions(spark, spark.read.schema(schema).parquet(source).inputFiles())
    n, known = 0, {}
    while (log := read_log(spark, f"{folder}/restart={n}/files")) is not None:
        known = {r.file: r.version for r in log.collect()}
        n += 1
    n = max(n - 1, 0)
    if any(known.get(f, version) != version for f, version in now.items()):
        n, known = n + 1, {}
    if new := sorted((f, version) for f, version in now.items() if f not in known):
        rows = spark.createDataFrame(new, "file string, version string").coalesce(1)
        append(rows, f"{folder}/restart={n}/files", hashlib.sha256(repr(new).encode()).hexdigest())
    return f"{folder}/restart={n}"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> str:
    """Write one micro-batch once to ``folder/batch_id=N``; a replay finds it done and adds nothing."""
    return write_once(df, f"{folder}/{BATCH_COLUMN}={batch_id}")


def run_available(writer, checkpoint: str) -> None:
    """Run a stream over all available input, then stop; progress is kept in ``checkpoint``."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def latest_per_key(
    spark: SparkSession, folder: str, keys: list[str], schema: T.StructType, newest_by: tuple[str, ...] = (BATCH_COLUMN,), merge_after: int = MERGE_AFTER
) -> DataFrame:
    """The newest value per key across the batch folders of a stream.

    Once ``merge_after`` batches have come in, their newest values are stored
    as a table of their own under ``folder/merged``. Later calls read the last
    such table and the batches after it, never the older ones again.
    ``newest_by`` are the columns that order the values of a key.
    """
    merged = f"{folder}/merged"
    last = next((n for n in reversed(part_numbers(spark, merged, BATCH_COLUMN)) if completed(spark, f"{merged}/{BATCH_COLUMN}={n}")), -1)
    fresh = [n for n in part_numbers(spark, folder, BATCH_COLUMN) if n > last]
    tables = read_parts(spark, merged, BATCH_COLUMN, [last]), read_parts(spark, folder, BATCH_COLUMN, fresh)
    parts = [p for p in tables if p is not None]
    if not parts:
        return spark.createDataFrame([], schema)
    others = [c for c in schema.fieldNames() if c not in keys]
    rows = reduce(DataFrame.unionByName, parts)
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*newest_by)).alias("_newest"))
    values = best.select(*keys, "_newest.*").select(*schema.fieldNames())
    if len(fresh) < merge_after:
        return values
    return spark.read.schema(schema).parquet(write_once(values, f"{merged}/{BATCH_COLUMN}={max(fresh)}"))
