"""Write-back fed by a stream of geocoding results.

Results may come late, repeatedly or in any order. Each micro-batch keeps its
newest update per permit; the newest of all batches is merged into the permits
table, so neither the split into batches nor a restart shows in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpoint import schemas
from parcelpoint.plans.history import UPDATE
from parcelpoint.sinks.attempts import write_attempt
from parcelpoint.sinks.writeback import apply_dated_updates
from parcelpoint.streaming.common import latest_per_key, read_stream, run_available, write_batch

#: A permit takes the result of the last run, and of that run the one written last.
NEWEST_BY = ("run_ts", "result_id")


def streaming_write_back(permits: DataFrame, results_source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the results arriving under ``results_source`` into ``permits``; returns the updated table.

    Results without usable coordinates change nothing. A permit geocoded after
    the run of its newest result keeps its values, and repeated permit rows
    stay. ``out_dir`` holds the progress, the updates seen so far and each
    updated table; ``permits`` is never written to. Running again with the same
    ``out_dir`` reads only results that are new.
    """
    spark = permits.sparkSession
    stream = read_stream(spark, results_source, schemas.PLACED_RESULTS, max_files_per_trigger)
    others = [c for c in schemas.PLACED_RESULTS.fieldNames() if c != "base_id"]

    def keep_newest(batch: DataFrame, batch_id: int) -> None:
        newest = batch.groupBy("base_id").agg(F.max_by(F.struct(*others), F.struct(*NEWEST_BY)).alias("_r"))
        write_batch(newest.select("base_id", "_r.*"), f"{out_dir}/updates", batch_id)

    run_available(stream.where(UPDATE).writeStream.foreachBatch(keep_newest), f"{out_dir}/_checkpoint")
    updates = latest_per_key(spark, f"{out_dir}/updates", ["base_id"], schemas.PLACED_RESULTS, NEWEST_BY)
    return spark.read.parquet(write_attempt(apply_dated_updates(permits, updates), f"{out_dir}/permits"))
