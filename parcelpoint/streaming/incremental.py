"""Streaming geocoding of permit rows as they arrive.

Permit rows are read as a stream; the child permits, inspections and GIS
layers are read whole for each micro-batch. Each batch is resolved exactly
as a batch pass would resolve those rows, and its updates and rejects go
to folders named by the batch id, written once, so a replay adds nothing.
The result keeps the newest update per ``base_id``, so rows that arrive
more than once, or a split into different micro-batches, give the same
table.

Only arriving permit rows are processed: unresolved permits and changes in
the child tables or GIS layers are picked up by a batch pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpoint import schemas
from parcelpoint.operators.projects import CUTOFF_YEAR
from parcelpoint.plans.geocode import resolution
from parcelpoint.sinks.logs import APPLICATION, append, reject_rows, run_id_for
from parcelpoint.sinks.writeback import stage_updates
from parcelpoint.sources.tables import TableSet
from parcelpoint.streaming.common import latest_per_key, read_stream, run_available, write_batch


def _one_row_per_permit(rows: DataFrame) -> DataFrame:
    """Repeated permit rows collapse to one per ``base_id`` (the greatest row, deterministic)."""
    others = [c for c in schemas.PERMIT_COLUMNS if c != "base_id"]
    best = rows.groupBy("base_id").agg(F.max(F.struct(*others)).alias("_r"))
    return best.select("base_id", *[F.col(f"_r.{c}").alias(c) for c in others])


def incremental_geocode(
    t: TableSet,
    permits_source: str,
    out_dir: str,
    cutoff_year: int = CUTOFF_YEAR,
    max_files_per_trigger: int | None = None,
    application: str = APPLICATION,
    rejects_path: str | None = None,
) -> DataFrame:
    """Geocode permit rows arriving under ``permits_source``; returns the updates so far.

    ``out_dir`` holds the checkpoint and the per-batch updates. Each batch
    appends its rejects once to the table at ``rejects_path``, by default
    ``out_dir/rejects``. Running again with the same ``out_dir`` resumes after
    the last completed batch.
    """
    spark = t.spark
    stream = read_stream(spark, permits_source, schemas.PERMITS, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        tb = t.replace(permits=_one_row_per_permit(batch))
        done = write_batch(resolution(tb, cutoff_year, restrict_children=True), f"{out_dir}/resolution", batch_id)
        res = spark.read.parquet(done)
        write_batch(stage_updates(res), f"{out_dir}/updates", batch_id)
        append(reject_rows(res, application), rejects_path or f"{out_dir}/rejects", run_id_for(f"{out_dir}/{batch_id}"))

    run_available(stream.writeStream.foreachBatch(process), f"{out_dir}/_checkpoint")
    return latest_per_key(spark, f"{out_dir}/updates", ["base_id"], schemas.UPDATES)
