"""Exact quantiles of groups too large to be sorted in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Values are first counted in steps of about a tenth of a percent of their size.
STEPS = 1000


def exact_quantiles(rows: DataFrame, key: str, value: str, percents: tuple[int, ...], count: str | None = None) -> DataFrame:
    """Per key the smallest values that at least so many percent of its rows don't exceed: ``key, percent, value, rows``.

    Values must be finite and not negative; NULLs don't count. ``count`` tells
    for how many rows a row stands, by default one. Counts per step show which step holds each
    quantile, and only the distinct values of those steps are put in order.
    There should be few keys: one row for each key and percent is broadcast.
    """
    n = F.col(count) if count else F.lit(1)
    step = F.floor(F.log1p(F.col(value)) * STEPS)
    values = rows.where(F.col(value).isNotNull()).select(F.col(key), F.col(value).alias("_value"), step.alias("_step"), n.cast("long").alias("_n"))
    steps = values.groupBy(key, "_step").agg(F.sum("_n").alias("_n"))
    whole, upto = Window.partitionBy(key), Window.partitionBy(key).orderBy("_step")
    held = (
        steps.withColumn("_rows", F.sum("_n").over(whole)).withColumn("_before", F.sum("_n").over(upto) - F.col("_n"))
        .withColumn("percent", F.explode(F.array(*(F.lit(p) for p in percents))))
        .withColumn("_rank", F.expr("(_rows * percent + 99) div 100") - F.col("_before")).where("_rank between 1 and _n")
        .select(key, "_step", "percent", "_rows", "_rank")
    )
    near = values.join(F.broadcast(held), [key, "_step"]).groupBy(key, "percent", "_value").agg(F.sum("_n").alias("_n"), F.first("_rank").alias("_rank"), F.first("_rows").alias("_rows"))
    reached = F.sum("_n").over(Window.partitionBy(key, "percent").orderBy("_value")) >= F.col("_rank")
    return near.withColumn("_reached", reached).where("_reached").groupBy(key, "percent").agg(F.min("_value").alias("value"), F.first("_rows").alias("rows"))
