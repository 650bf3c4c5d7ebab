"""Streaming inspection counts: passed finals per permit and daily volumes.

Both are running aggregations without a watermark, because every row
counts whatever its lateness. The aggregation state lives in the
checkpoint, so a restart resumes without recounting or losing rows; each
micro-batch writes the keys it changed (update mode) to its own folder,
and the result keeps the newest value per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelpoint import schemas
from parcelpoint.operators.inspections import PASS_RESULTS, final_codes
from parcelpoint.operators.util import broadcast_if_small
from parcelpoint.sinks.attempts import write_attempt
from parcelpoint.streaming.common import BATCH_COLUMN, latest_per_key, read_stream, run_available

PASSED_FINALS = T.StructType(
    [T.StructField("permit_no", T.StringType()), T.StructField("n", T.LongType())]
)
DAILY = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("requests", T.LongType()),
        T.StructField("passes", T.LongType()),
    ]
)


def _run_update_stream(agg: DataFrame, out_dir: str) -> None:
    """Write each micro-batch's changed keys.

    A replayed batch is written again, since only running it commits its
    state; readers take one attempt of each batch.
    """
    writer = agg.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_attempt(df, f"{out_dir}/values/{BATCH_COLUMN}={batch_id}")
    )
    run_available(writer, f"{out_dir}/_checkpoint")


def streaming_passed_finals(
    spark: SparkSession,
    inspections_source: str,
    codes: DataFrame,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Passed final inspections per permit number, maintained over an inspection stream.

    ``codes`` is the static code table, joined to each micro-batch.
    """
    stream = read_stream(spark, inspections_source, schemas.INSPECTIONS, max_files_per_trigger)
    finals = stream.join(broadcast_if_small(final_codes(codes), 100_000), "inspection_code").where(
        F.col("result").isin(*PASS_RESULTS)
    )
    agg = finals.groupBy("permit_no").agg(F.count("insp_req_id").alias("n"))
    _run_update_stream(agg, out_dir)
    return latest_per_key(spark, f"{out_dir}/values", ["permit_no"], PASSED_FINALS)


def daily_inspection_counts(
    spark: SparkSession,
    inspections_source: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Requests and passes per calendar day of the request time, late rows included."""
    stream = read_stream(spark, inspections_source, schemas.INSPECTIONS, max_files_per_trigger)
    agg = (
        stream.where(F.col("requested_at").isNotNull())
        .groupBy(F.to_date("requested_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("result").isin(*PASS_RESULTS), 1)).alias("passes"),
        )
    )
    _run_update_stream(agg, out_dir)
    return latest_per_key(spark, f"{out_dir}/values", ["day"], DAILY)
