"""Inspection filters: passes, final inspections and per-permit final counts.

A permit that passed a final inspection is finished and no longer needs a
location. The code table is a short, fixed reference list; it is broadcast
only after its size has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpoint.operators.util import broadcast_if_small

# Result codes that count as a pass: A approved, P partial pass.
PASS_RESULTS = ("A", "P")

# Code type that is never counted as a final inspection.
EXCLUDED_CODE_TYPE = 1


def passed_inspections(inspections: DataFrame) -> DataFrame:
    """Rows whose result is exactly ``A`` or ``P`` (case- and space-sensitive)."""
    return inspections.where(F.col("result").isin(*PASS_RESULTS))


def final_codes(codes: DataFrame) -> DataFrame:
    """Codes that mark a final inspection of a counted type; a NULL type is not counted."""
    return codes.where(
        (F.col("is_final") == 1) & F.col("code_type").isNotNull() & (F.col("code_type") != EXCLUDED_CODE_TYPE)
    ).select("inspection_code", "code_type")


def final_inspections(inspections: DataFrame, codes: DataFrame) -> DataFrame:
    """Inspection rows whose code is a counted final inspection, with the code type appended."""
    finals = broadcast_if_small(final_codes(codes), max_rows=100_000)
    return inspections.join(finals, "inspection_code", "inner").select(
        "insp_req_id", "permit_no", "inspection_code", "result", "code_type"
    )


def passed_final_counts(inspections: DataFrame, codes: DataFrame) -> DataFrame:
    """Per permit number with a passed final, the passed finals that carry a request id.

    ``n`` may be 0: a permit whose passed finals all lack a request id still
    has a row, and still counts as finalled. The count is aggregated map-side
    first, so a permit with a large share of all inspections adds one row per
    task to the shuffle.
    """
    passed = passed_inspections(final_inspections(inspections, codes))
    return passed.groupBy("permit_no").agg(F.count("insp_req_id").alias("n"))


def finalled_permits(inspections: DataFrame, codes: DataFrame) -> DataFrame:
    """Distinct permit numbers with at least one passed final inspection."""
    return passed_final_counts(inspections, codes).select("permit_no")
