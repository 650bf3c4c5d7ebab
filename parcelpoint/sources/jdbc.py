"""Reading the input tables from, and writing results to, a SQL database over JDBC.

Reads are split into parallel range queries on a numeric column whose
bounds come from one ``MIN``/``MAX`` query run in the database; each
statement carries a timeout. Filters and bound parameters applied to the
returned DataFrame (see :func:`parcelpoint.sources.tables.parameterized_scan`)
are pushed into the database's ``WHERE`` clause as values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from parcelpoint.sources.tables import conform

# Seconds a database statement may run before it is cancelled.
QUERY_TIMEOUT = 60


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    partition_column: str | None = None,
    num_partitions: int = 1,
    query_timeout: int = QUERY_TIMEOUT,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` into the declared ``schema``, in ``num_partitions`` range queries on ``partition_column``."""
    base = {"url": url, "queryTimeout": str(query_timeout), "preferTimestampNTZ": "true", **(options or {})}
    df = spark.read.format("jdbc").options(**base).option("dbtable", table).load()
    if partition_column is not None and num_partitions > 1:
        stored = next((f.name for f in df.schema.fields if f.name.lower() == partition_column.lower()), None)
        if stored is None:
            raise ValueError(f"{table}: no column {partition_column!r} to split on")
        quoted = '"' + stored.replace('"', '""') + '"'
        bounds = (
            spark.read.format("jdbc")
            .options(**base)
            .option("query", f"SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {table}")
            .load()
            .first()
        )
        if bounds is not None and bounds[0] is not None:
            df = (
                spark.read.format("jdbc")
                .options(**base)
                .options(
                    dbtable=table,
                    partitionColumn=stored,
                    lowerBound=str(bounds[0]),
                    upperBound=str(bounds[1]),
                    numPartitions=str(num_partitions),
                )
                .load()
            )
    return conform(df, schema, f"{url} {table}")


def jdbc_append(df: DataFrame, url: str, table: str, options: dict[str, str] | None = None) -> None:
    """Append ``df`` to a database table (a staging table for updates, or a log)."""
    df.write.format("jdbc").options(url=url, dbtable=table, **(options or {})).mode("append").save()
