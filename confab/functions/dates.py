"""Date parsing helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Free-form manifest dates, tried in this order: "Jul 1, 2025", "2025-7-1", "01/07/2025".
MANIFEST_DATE_PATTERNS = ["MMM d, yyyy", "yyyy-M-d", "d/M/yyyy"]

ISO_TIMESTAMP = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}(:[0-9]{2}(:[0-9]{2}([.,][0-9]{1,9})?)?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
)


def as_date_literal(value: str | dt.date) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def strict_iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text as a date; anything else, impossible days included, gives NULL."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def parse_manifest_date(text: Column) -> Column:
    """First manifest pattern that fits the whole value, as a date."""
    return F.coalesce(*[F.try_to_date(text, p) for p in MANIFEST_DATE_PATTERNS])


def iso_timestamp_date(text: Column) -> Column:
    """Date part of an ISO-8601 timestamp, in the timestamp's own offset (never shifted)."""
    return F.when(text.rlike(ISO_TIMESTAMP), strict_iso_date(F.substring(text, 1, 10)))


def parse_instant(text: Column) -> Column:
    """ISO-8601 instant text as a timestamp; a trailing Z means UTC; junk gives NULL."""
    cleaned = F.regexp_replace(text, r"Z$", "+00:00")
    return F.when(text.rlike(ISO_TIMESTAMP), F.try_to_timestamp(cleaned))
