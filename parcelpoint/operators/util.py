"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpoint.session import run_folder


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only when ``df`` is proven to hold at most ``max_rows`` rows.

    The rows are counted where they are; a larger table is left to the
    planner, which shuffles it or, with adaptive execution, broadcasts it once
    its real size is known.
    """
    return F.broadcast(df) if df.count() <= max_rows else df



def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table into a new folder of the shared work folder and read it back.

    Later steps restart from this table, not from the inputs, when an executor is lost.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
