"""Lookup joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds this share of the rows and more rows than a task minds.
HOT_SHARE = 0.001
HOT_ROWS = 10_000

# Parts that the rows of a hot key are dealt to.
HOT_PARTS = 64


def hot_keys(rows: DataFrame, key: str, share: float = HOT_SHARE, least: int = HOT_ROWS) -> DataFrame:
    """The keys holding at least ``share`` of the rows and ``least`` rows: at most ``1 / share`` of them."""
    threshold = max(least, rows.count() * share)
    return rows.groupBy(key).count().where(F.col("count") >= threshold).select(key)


def split_lookup_join(left: DataFrame, right: DataFrame, key: str, hot: DataFrame, parts: int = HOT_PARTS) -> DataFrame:
    """``left`` left-joined to ``right`` (unique on ``key``), with the rows of ``hot`` keys dealt to ``parts`` parts.

    ``hot`` comes from :func:`hot_keys` and is broadcast. The few rows of
    ``right`` with such a key are repeated for each part; all others have one
    part. The result equals ``left.join(right, key, "left")``.
    """
    marked = F.broadcast(hot.withColumn("_hot", F.lit(True)))
    part = F.when(F.col("_hot"), F.pmod(F.xxhash64(*left.columns), F.lit(parts))).otherwise(0).cast("int")
    every = F.sequence(F.lit(0), F.when(F.col("_hot"), parts - 1).otherwise(0))
    dealt = left.join(marked, key, "left").withColumn("_part", part).drop("_hot")
    found = right.join(marked, key, "left").withColumn("_part", F.explode(every)).drop("_hot")
    return dealt.join(found, [key, "_part"], "left").drop("_part")
