"""Conversion of raw coordinates to the stored 32-bit integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even_int(c: Column | str) -> Column:
    """Round to the nearest integer, ties to even, as ``int``.

    NULL input, or a rounded value outside the 32-bit range, gives NULL
    rather than an overflow error.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.bround(c, 0).try_cast("int")
