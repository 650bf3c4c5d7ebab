"""Write-once outputs that survive retries without deleting anything.

Each output folder holds attempts, ``attempt=<id>/``. A write is skipped
when a completed attempt (one with ``_SUCCESS``) exists, and otherwise goes
to a new attempt, so a retried step or replayed micro-batch neither
duplicates rows nor removes what an earlier attempt left. Readers take the
completed attempt only.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

ATTEMPT = "attempt"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def file_versions(spark: SparkSession, files: list[str]) -> dict[str, str]:
    """Size and modification time of each file, so that a replaced one is told from the old; each folder is listed once."""
    found = {}
    for folder in {f.rsplit("/", 1)[0] for f in files}:
        fs, p = _fs(spark, unquote(folder))
        for s in fs.listStatus(p):
            found[folder, s.getPath().getName()] = f"{s.getLen()} {s.getModificationTime()}"
    return {f: found.get((f.rsplit("/", 1)[0], unquote(f.rsplit("/", 1)[1])), "gone") for f in files}


def _children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    base = path.rstrip("/")
    return sorted(
        f"{base}/{s.getPath().getName()}"
        for s in fs.listStatus(p)
        if s.isDirectory() and s.getPath().getName().startswith(prefix)
    )


def completed(spark: SparkSession, folder: str) -> str | None:
    """The completed attempt under ``folder``, if any."""
    for attempt in _children(spark, folder, f"{ATTEMPT}="):
        fs, p = _fs(spark, f"{attempt}/_SUCCESS")
        if fs.exists(p):
            return attempt
    return None


def write_attempt(df: DataFrame, folder: str) -> str:
    """Write ``df`` as a new attempt under ``folder``, whatever is there."""
    path = f"{folder}/{ATTEMPT}={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def write_once(df: DataFrame, folder: str) -> str:
    """Write ``df`` as a new attempt under ``folder`` unless one completed; return the completed attempt.

    Rows are not compared: a folder belongs to one step of one run, which
    :func:`claim` holds to its inputs and parameters.
    """
    return completed(df.sparkSession, folder) or write_attempt(df, folder)


class OtherRun(ValueError):
    """A run folder already holds a run with other inputs or parameters."""


def claim(spark: SparkSession, folder: str, facts: dict[str, str | None]) -> dict[str, str]:
    """Record the inputs and parameters of the run that owns ``folder``, and return them.

    A retry must give the same ones, or None for those it takes from the
    record; anything else raises :class:`OtherRun` before a row is written.
    """
    if completed(spark, f"{folder}/run") is None:
        rows = [(k, v) for k, v in facts.items() if v is not None]
        write_once(spark.createDataFrame(rows, "name string, value string").coalesce(1), f"{folder}/run")
    recorded = {r.name: r.value for r in read_once(spark, f"{folder}/run").collect()}
    for name, value in facts.items():
        if value is not None and recorded.get(name) != value:
            raise OtherRun(f"{folder} holds a run with {name} {recorded.get(name)}, not {value}; use a new folder")
    return recorded


def read_once(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the completed attempt under ``folder``."""
    done = completed(spark, folder)
    if done is None:
        raise FileNotFoundError(f"no completed output under {folder}")
    return spark.read.parquet(done)


def part_numbers(spark: SparkSession, table: str, key: str) -> list[int]:
    """The numbers of the ``key=number`` parts of ``table``, completed or not, from one listing."""
    return sorted(int(part.rsplit("=", 1)[1]) for part in _children(spark, table, f"{key}="))


def read_parts(spark: SparkSession, table: str, key: str, numbers: list[int] | None = None) -> DataFrame | None:
    """The completed parts of ``table`` with ``key`` as a column, or None when there is none.

    With ``numbers`` only those parts are looked at.
    """
    parts = _children(spark, table, f"{key}=") if numbers is None else [f"{table}/{key}={n}" for n in numbers]
    done = [attempt for part in parts if (attempt := completed(spark, part)) is not None]
    if not done:
        return None
    return spark.read.option("basePath", table).parquet(*done).drop(ATTEMPT)
