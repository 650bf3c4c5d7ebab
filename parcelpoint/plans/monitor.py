"""Backlog monitoring: counts per city and an opt-in alert queued to an outbox.

The alert fires when a small backlog remains (``low <= n <= high``) during
an alert window; a large backlog means the run is still working and an
empty one means there is nothing to fix. Nothing is sent: the row is
appended to an outbox table that a delivery service reads.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpoint.functions.clock import in_alert_window
from parcelpoint.plans.candidates import candidate_rows
from parcelpoint.sinks.writeback import run_timestamp
from parcelpoint.sources.tables import TableSet

# Defaults of the backlog notification; recipient and text are deployment settings.
ALERT_LOW = 1
ALERT_HIGH = 49
ALERT_RECIPIENT = "permit-gis-team@example.org"
ALERT_SUBJECT = "Invalid Addresses / Parcels found"
ALERT_BODY = "Some permits could not be geocoded. The unresolved report lists each one with its reason."


def backlog_by_city(t: TableSet) -> DataFrame:
    """Candidates per city as typed on the permits (NULL is one group)."""
    return candidate_rows(t, extra_columns=("city",)).groupBy("city").agg(F.count(F.lit(1)).alias("n"))


def backlog_alert(
    candidates: DataFrame,
    run_ts: str | _dt.datetime | None = None,
    low: int = ALERT_LOW,
    high: int = ALERT_HIGH,
    recipient: str = ALERT_RECIPIENT,
    subject: str = ALERT_SUBJECT,
    body: str = ALERT_BODY,
) -> DataFrame:
    """One notification row (recipient, subject, body, backlog) when the alert fires, else none."""
    n = candidates.agg(F.count(F.lit(1)).alias("backlog"))
    fires = F.col("backlog").between(low, high) & in_alert_window(run_timestamp(run_ts))
    return n.where(fires).select(
        F.lit(recipient).alias("recipient"), F.lit(subject).alias("subject"), F.lit(body).alias("body"), "backlog"
    )


def outbox_rows(alert: DataFrame) -> DataFrame:
    """The alert shaped as an outbox row (recipient, subject, body)."""
    return alert.select("recipient", "subject", "body")
