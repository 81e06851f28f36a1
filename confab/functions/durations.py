"""Duration labels: parsing stored labels and formatting page durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from confab.functions.text import ustrip


def label_minutes(label: Column, accept_short_units: bool = False) -> Column:
    """Whole minutes of a duration label such as ``47 mins`` or ``1h 30mins``.

    Hours count only when the text before the first ``h`` is all digits;
    minutes only when ``min`` appears: the digits before the first ``min``
    (after the first ``h`` if there is one).  ``1h 30m`` therefore reads 60 and
    ``1.5 mins`` reads 15.  Empty labels and a total of 0 give NULL.

    ``accept_short_units=True`` also reads a whole number followed by ``m``
    as minutes, so the display format ``1h 30m`` reads 90 and ``45m`` reads 45.
    """
    s = F.lower(label)
    hours_text = ustrip(F.substring_index(s, "h", 1))
    hours = F.when(
        s.contains("h") & hours_text.rlike(r"^[0-9]+$"), hours_text.try_cast("bigint") * 60
    ).otherwise(F.lit(0))
    before_min = F.substring_index(s, "min", 1)
    minute_part = F.when(before_min.contains("h"), F.regexp_extract(before_min, r"^[^h]*h([^h]*)", 1)).otherwise(
        before_min
    )
    minute_digits = F.regexp_replace(minute_part, r"[^0-9]", "")
    minutes = F.when(s.contains("min") & (minute_digits != ""), minute_digits.try_cast("bigint")).otherwise(F.lit(0))
    if accept_short_units:
        short = F.regexp_extract(s, r"(?<![0-9.])([0-9]+)\s*m", 1)
        minutes = F.when(short != "", short.try_cast("bigint")).otherwise(minutes)
    total = hours + minutes
    return F.when(label.isNull() | (label == ""), None).otherwise(
        F.when(total > 0, total.try_cast("int"))
    )


def seconds_label(seconds: Column) -> Column:
    """Display label of a recording length: ``N mins`` below an hour, else ``Hh Mm``."""
    m = F.floor(seconds / 60).cast("bigint")
    return (
        F.when(seconds.isNull() | (seconds < 60), F.lit("0 mins"))
        .when(m < 60, F.concat(m.cast("string"), F.lit(" mins")))
        .otherwise(F.concat((m / 60).cast("bigint").cast("string"), F.lit("h "), (m % 60).cast("string"), F.lit("m")))
    )


# Reference SQL (DuckDB) of the label rule applied to every stored call.
NORMALIZE_DURATIONS_SQL = """
WITH s AS (SELECT id, duration_raw, lower(duration_raw) AS s FROM calls),
p AS (
  SELECT id, duration_raw, s,
         CASE WHEN contains(s, 'h') AND regexp_full_match(trim(split_part(s, 'h', 1)), '[0-9]+')
              THEN CAST(trim(split_part(s, 'h', 1)) AS BIGINT) * 60 ELSE 0 END AS hours,
         CASE WHEN contains(s, 'min')
              THEN TRY_CAST(NULLIF(regexp_replace(
                     CASE WHEN contains(split_part(s, 'min', 1), 'h') THEN split_part(split_part(s, 'min', 1), 'h', 2)
                          ELSE split_part(s, 'min', 1) END, '[^0-9]', '', 'g'), '') AS BIGINT)
         END AS minutes
  FROM s
)
SELECT id, duration_raw,
       CASE WHEN duration_raw IS NULL OR duration_raw = '' THEN NULL
            WHEN hours + coalesce(minutes, 0) > 0 THEN CAST(hours + coalesce(minutes, 0) AS INTEGER) END AS minutes
FROM p
"""
