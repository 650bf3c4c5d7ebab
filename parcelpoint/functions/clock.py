"""Alert windows: 07:00-07:29 and 14:00-14:29 local time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours in which the backlog alert may fire, during their first half hour.
ALERT_HOURS = (7, 14)
ALERT_MINUTE_LIMIT = 30


def in_alert_window(ts: Column | str) -> Column:
    """True when the hour is 7 or 14 and the minute is below 30; seconds are ignored."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.hour(ts).isin(*ALERT_HOURS) & (F.minute(ts) < ALERT_MINUTE_LIMIT)
