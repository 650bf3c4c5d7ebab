"""Typed scans of the permit and GIS tables.

Schemas are declared in :mod:`parcelpoint.schemas`. A scan checks the
files' own schema against the declaration before any row is read, so a
missing or mistyped column fails the job with the column's name instead
of silently reading NULLs.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from parcelpoint import schemas

# Physical types that Spark's Parquet reader widens losslessly to the declared type.
_WIDENING = {
    (T.IntegerType(), T.LongType()),
    (T.ShortType(), T.IntegerType()),
    (T.ShortType(), T.LongType()),
    (T.FloatType(), T.DoubleType()),
    (T.IntegerType(), T.DoubleType()),
    (T.TimestampType(), T.TimestampNTZType()),
}


class SchemaMismatch(ValueError):
    """A table's files do not fit the declared schema."""


def _fits(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared or (found, declared) in _WIDENING:
        return True
    if isinstance(found, T.ArrayType) and isinstance(declared, T.ArrayType):
        return _fits(found.elementType, declared.elementType)
    if isinstance(found, T.StructType) and isinstance(declared, T.StructType):
        have = {f.name: f.dataType for f in found.fields}
        return all(f.name in have and _fits(have[f.name], f.dataType) for f in declared.fields)
    return False


def typed_scan(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` into exactly the columns and types of ``schema``.

    Extra columns in the files are dropped and lossless widenings are cast.
    The footer of every file is checked, in tasks, so one file that lacks a
    column stops the job instead of being read as NULLs. No data is scanned for
    it; the returned DataFrame keeps Parquet filter and column pushdown.
    """
    df = spark.read.format(fmt).load(path)
    if fmt == "parquet":
        _check_files(df, schema)
    return conform(df, schema, path)


def _check_files(df: DataFrame, schema: T.StructType) -> None:
    """Raise for the first file of a table that does not fit the declared schema."""
    files = df.inputFiles()
    if len(files) < 2:  # the DataFrame's own schema is that of the file
        return

    def misfits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri in batch["file"]:
                system, name = pafs.FileSystem.from_uri(uri)
                found = from_arrow_schema(pq.read_schema(name, filesystem=system), prefer_timestamp_ntz=True)
                if problem := _misfit(found, schema):
                    yield pd.DataFrame({"problem": [f"{uri}: {problem}"]})

    spark = df.sparkSession
    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), 200))
    if bad := listed.mapInPandas(misfits, "problem string").first():
        raise SchemaMismatch(bad.problem)


def _misfit(found: T.StructType, declared: T.StructType) -> str | None:
    """What keeps columns from fitting the declared ones, naming the first that doesn't."""
    have = {f.name.lower(): f for f in found.fields}
    for f in declared.fields:
        if f.name.lower() not in have:
            return f"column {f.name!r} is missing"
        kind = have[f.name.lower()].dataType
        if not _fits(kind, f.dataType):
            return f"column {f.name!r} has type {kind.simpleString()}, declared {f.dataType.simpleString()}"
    return None


def conform(df: DataFrame, schema: T.StructType, source: str) -> DataFrame:
    """``df`` with exactly the declared columns and types, or a :class:`SchemaMismatch` naming the column.

    Names match case-insensitively (databases may upper-case them); lossless
    widenings are cast; extra columns are dropped.
    """
    if problem := _misfit(df.schema, schema):
        raise SchemaMismatch(f"{source}: {problem}")
    have = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        found = have[f.name.lower()]
        col = F.col(f"`{found.name}`")
        cols.append((col if found.dataType == f.dataType else col.cast(f.dataType)).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{path}/{name}.parquet`` with its declared schema."""
    return typed_scan(spark, f"{path.rstrip('/')}/{name}.parquet", schemas.TABLES[name])


@dataclass
class TableSet:
    """The seven input tables of a geocoding run, read lazily and typed."""

    spark: SparkSession
    path: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "TableSet":
        """A table set over DataFrames the caller already holds (any subset of the seven)."""
        unknown = set(frames) - set(schemas.TABLES)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        ts = cls(spark, "")
        ts._cache.update(frames)
        return ts

    def replace(self, **frames: DataFrame) -> "TableSet":
        """The same tables with some replaced, e.g. a new permits snapshot."""
        ts = TableSet(self.spark, self.path, dict(self._cache))
        ts._cache.update(frames)
        return ts

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.path, name)
        return self._cache[name]


def load_tables(spark: SparkSession, path: str) -> TableSet:
    """All input tables under ``path``; each is scanned only when first used."""
    return TableSet(spark, path)


def _as_timestamp_text(value: str | _dt.datetime) -> str:
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if not isinstance(value, _dt.datetime):
        raise TypeError(f"expected a timestamp, got {type(value).__name__}")
    return value.isoformat(sep=" ")


def parameterized_scan(
    spark: SparkSession,
    inspections: DataFrame,
    start: str | _dt.datetime = "2015-01-01 00:00:00",
    end: str | _dt.datetime = "2016-01-01 00:00:00",
) -> DataFrame:
    """Inspection requests with ``start <= requested_at < end``.

    The bounds travel as bound SQL parameters, never as query text, and the
    range predicate reaches the Parquet scan as a pushed filter. Values that
    are not timestamps raise before any query runs.
    """
    return spark.sql(
        "SELECT * FROM {src} WHERE requested_at >= CAST(:start AS TIMESTAMP_NTZ) "
        "AND requested_at < CAST(:end AS TIMESTAMP_NTZ)",
        args={"start": _as_timestamp_text(start), "end": _as_timestamp_text(end)},
        src=inspections,
    )
