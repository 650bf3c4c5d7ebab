"""Reading input tables and keeping intermediate ones where every executor finds them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelpoint.session import run_folder


FILTER_BITS = 1 << 24
ROW_GROUP_BYTES = 16 << 20


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def texts(documents: DataFrame) -> DataFrame:
    """`doc_id` as bigint and `text`, whatever other columns there are; rows without an id are left out."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table into a new folder of the shared work folder and read it back.

    Later steps then restart from this table, not from the inputs, when an
    executor is lost. Small row groups keep the memory of tasks low that write
    or read long texts.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def maybe_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Mark with `_maybe` the documents whose id may be among `ids`, without shuffling texts.

    Both have `doc_id`. Ids are hashed to FILTER_BITS bits, which are broadcast
    as at most FILTER_BITS / 64 rows however many ids there are. False is
    certain; with many ids, more and more other documents are marked as well.
    """
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(FILTER_BITS))
    marks = (
        ids.select(slot.alias("_slot")).groupBy(F.shiftright("_slot", 6).alias("_word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(_slot & 63))")).alias("_marks"))
    )
    found = docs.withColumn("_slot", slot).withColumn("_word", F.shiftright("_slot", 6)).join(F.broadcast(marks), "_word", "left")
    return found.withColumn("_maybe", F.expr("coalesce(getbit(_marks, int(_slot & 63)) = 1, false)")).drop("_slot", "_word", "_marks")


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose `doc_id` is not among `ids`; few texts are shuffled if few ids are given."""
    marked = maybe_among(docs, ids)
    gone = ids.select(F.col("doc_id").alias("_gone"))
    kept = marked.where("_maybe").join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")
    return marked.where("not _maybe").union(kept).select(*docs.columns)


def small_side(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Mark a side of a join for broadcast if it has at most `rows` rows; a larger one is shuffled."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def numbered(df: DataFrame, key: str, order: list[str], into: str, spread: Column, parts: int = 256) -> DataFrame:
    """Number the rows of each key from 0 without gaps, however many rows a key has.

    Rows are dealt by `spread` into `parts` parts of their key; parts are
    numbered on their own and shifted by the size of the parts before them, so
    no task has to hold or sort a whole key. `order` must tell rows apart.
    """
    dealt = df.withColumn("_part", F.pmod(spread, F.lit(parts)).cast("int"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = (
        dealt.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_n"))
        .select(key, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    )
    within = F.row_number().over(Window.partitionBy(key, "_part").orderBy(*order)) - 1
    return (
        dealt.withColumn(into, within)
        .join(shift, [key, "_part"])
        .withColumn(into, F.col(into) + F.col("_shift"))
        .drop("_part", "_shift")
    )


def in_order(df: DataFrame, order: list[Column], into: str) -> DataFrame:
    """Number all rows from 0 in the given order without gaps, no task sorting more than its range of them.

    `order` must tell rows apart. The rows are written once, so that every
    later read sees the same ranges.
    """
    ranges = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # over one row a range
    shift = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return ranges.withColumn(into, within).join(F.broadcast(shift), "_range").withColumn(into, F.col(into) + F.col("_shift")).drop("_range", "_shift")
