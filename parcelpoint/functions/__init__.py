"""Column expressions: address keys, coordinate rounding and alert windows."""

from parcelpoint.functions.keys import (
    normalized_part,
    normalized_permit_key,
    normalized_site_key,
    opt_part,
    permit_key,
    site_key,
)
from parcelpoint.functions.numbers import round_half_even_int
from parcelpoint.functions.clock import in_alert_window

__all__ = [
    "in_alert_window",
    "normalized_part",
    "normalized_permit_key",
    "normalized_site_key",
    "opt_part",
    "permit_key",
    "round_half_even_int",
    "site_key",
]
