"""Project eligibility from master and associated permits.

A project (one ``permits`` row) is eligible when some pair of one of its
master permits and one of its associated permits qualifies: the master is
neither completed nor void, the associated permit is not void and has not
passed a final inspection, and the master's issue date, else the associated
issue date, falls in a year after the cutoff. A project without masters
(or without associated permits) pairs with one all-NULL row on that side.

The literal pairs are available below (``join_master`` ... ``without_passed_final``)
but multiply rows per project. ``eligibility_flags`` decides the same
question from four flags aggregated per project, so no join fans out and
every shuffle is keyed by ``base_id``:

* ``m_recent``: an open master was issued after the cutoff;
* ``m_undated``: an open master has no issue date (true without masters);
* ``a_open``: an open associated permit exists (true without any);
* ``a_recent``: an open associated permit was issued after the cutoff.

eligible = (m_recent and a_open) or (m_undated and a_recent).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpoint.operators.inspections import finalled_permits

# Issue years up to and including this one are too old to geocode.
CUTOFF_YEAR = 2014

PAIR_COLUMNS = [
    "base_id",
    "m_issue_date",
    "m_co_date",
    "m_void_date",
    "a_permit_no",
    "a_issue_date",
    "a_void_date",
]


def join_master(permits: DataFrame, master: DataFrame) -> DataFrame:
    """Every (project, master) pair; a project without masters keeps one row of NULLs."""
    m = master.select(
        "base_id",
        F.col("issue_date").alias("m_issue_date"),
        F.col("co_date").alias("m_co_date"),
        F.col("void_date").alias("m_void_date"),
    )
    return permits.select("base_id").join(m, "base_id", "left")


def join_assoc(pairs: DataFrame, assoc: DataFrame) -> DataFrame:
    """Every (project, master, associated) triple, NULLs where a side has no rows."""
    a = assoc.select(
        "base_id",
        F.col("permit_no").alias("a_permit_no"),
        F.col("issue_date").alias("a_issue_date"),
        F.col("void_date").alias("a_void_date"),
    )
    return pairs.join(a, "base_id", "left").select(*PAIR_COLUMNS)


def issued_after(pairs: DataFrame, cutoff_year: int = CUTOFF_YEAR) -> DataFrame:
    """Pairs whose master issue date, else associated issue date, is in a year after the cutoff."""
    return pairs.where(F.year(F.coalesce("m_issue_date", "a_issue_date")) > cutoff_year)


def open_permits(pairs: DataFrame) -> DataFrame:
    """Pairs whose master is neither completed nor void and whose associated permit is not void."""
    return pairs.where(
        F.col("m_co_date").isNull() & F.col("m_void_date").isNull() & F.col("a_void_date").isNull()
    )


def without_passed_final(pairs: DataFrame, finalled: DataFrame) -> DataFrame:
    """Pairs whose associated permit is absent or has no passed final inspection."""
    f = finalled.select(F.col("permit_no").alias("a_permit_no"))
    return pairs.join(f, "a_permit_no", "left_anti").select(*PAIR_COLUMNS)


def _recent(c: str, cutoff_year: int):
    return F.coalesce(F.year(c) > cutoff_year, F.lit(False))


def master_flags(master: DataFrame, cutoff_year: int = CUTOFF_YEAR) -> DataFrame:
    """Per project with masters: ``m_recent`` and ``m_undated``."""
    is_open = F.col("co_date").isNull() & F.col("void_date").isNull()
    return master.groupBy("base_id").agg(
        F.bool_or(is_open & _recent("issue_date", cutoff_year)).alias("m_recent"),
        F.bool_or(is_open & F.col("issue_date").isNull()).alias("m_undated"),
    )


def assoc_flags(assoc: DataFrame, finalled: DataFrame, cutoff_year: int = CUTOFF_YEAR) -> DataFrame:
    """Per project with associated permits: ``a_open`` and ``a_recent``.

    ``finalled`` is the distinct set of permit numbers with a passed final;
    the join to it is many-to-one and keyed by the permit number.
    """
    marked = assoc.join(
        finalled.select("permit_no", F.lit(True).alias("_finalled")), "permit_no", "left"
    )
    is_open = F.col("void_date").isNull() & F.col("_finalled").isNull()
    return marked.groupBy("base_id").agg(
        F.bool_or(is_open).alias("a_open"),
        F.bool_or(is_open & _recent("issue_date", cutoff_year)).alias("a_recent"),
    )


FLAG_COLUMNS = ["m_recent", "m_undated", "a_open", "a_recent", "eligible"]


def with_eligibility(
    projects: DataFrame,
    master: DataFrame,
    assoc: DataFrame,
    finalled: DataFrame,
    cutoff_year: int = CUTOFF_YEAR,
) -> DataFrame:
    """``projects`` (any rows with a ``base_id``) with the four flags and ``eligible`` added.

    Both flag tables are aggregated per ``base_id`` before they are joined,
    so all three inputs share one hash partitioning on ``base_id`` and no
    join fans out.
    """
    flags = projects.join(master_flags(master, cutoff_year), "base_id", "left").join(
        assoc_flags(assoc, finalled, cutoff_year), "base_id", "left"
    )
    flags = flags.withColumns(
        {
            "m_recent": F.coalesce("m_recent", F.lit(False)),
            "m_undated": F.coalesce("m_undated", F.lit(True)),
            "a_open": F.coalesce("a_open", F.lit(True)),
            "a_recent": F.coalesce("a_recent", F.lit(False)),
        }
    )
    return flags.withColumn(
        "eligible", (F.col("m_recent") & F.col("a_open")) | (F.col("m_undated") & F.col("a_recent"))
    )


def eligibility_flags(
    permits: DataFrame,
    master: DataFrame,
    assoc: DataFrame,
    inspections: DataFrame,
    codes: DataFrame,
    cutoff_year: int = CUTOFF_YEAR,
) -> DataFrame:
    """One row per project: ``base_id``, the four flags and ``eligible``."""
    finalled = finalled_permits(inspections, codes)
    return with_eligibility(permits.select("base_id"), master, assoc, finalled, cutoff_year).select(
        "base_id", *FLAG_COLUMNS
    )
