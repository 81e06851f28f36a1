"""Exporting the newest stored calls as JSON or CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, StructType, TimestampType

FORMATS = ("json", "csv")
DEFAULT_LIMIT = 10000


def iso_utc(ts: Column, session_tz: str = "UTC") -> Column:
    """ISO-8601 text of a timestamp in UTC: seconds, microseconds only when present, and ``Z``.

    ``date_format`` renders in the session time zone, so the instant is first
    shifted from ``session_tz`` to UTC wall-clock time.
    """
    if session_tz not in ("UTC", "Z", "+00:00", "Etc/UTC", "GMT"):
        ts = F.to_utc_timestamp(ts, session_tz)
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    return F.when(ts.isNull(), None).when(micros == "000000", F.concat(whole, F.lit("Z"))).otherwise(
        F.concat(whole, F.lit("."), micros, F.lit("Z"))
    )


def newest_calls(calls: DataFrame, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Calls of any status, latest ``call_date`` first, ties by id; at most ``limit`` unless it is None.

    The newest are chosen by id and date alone; only then are their whole rows read
    and sorted, in several tasks.
    """
    order = [F.desc("call_date"), F.asc("id")]
    if limit is not None:
        newest = calls.select("id", "call_date").orderBy(*order).limit(limit).select("id")
        calls = calls.join(newest, "id", "left_semi")
    return calls.orderBy(*order)


def calls_as_text_dates(calls: DataFrame) -> DataFrame:
    """All columns, with dates as ``yyyy-MM-dd`` and timestamps as ISO-8601 UTC text."""
    tz = calls.sparkSession.conf.get("spark.sql.session.timeZone")
    cols = []
    for f in calls.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, TimestampType):
            c = iso_utc(c, tz)
        cols.append(c.alias(f.name))
    return calls.select(*cols)


def calls_as_csv_text(calls: DataFrame) -> DataFrame:
    """Every value as text: nested columns as JSON, NULL kept as NULL (an empty CSV field)."""
    text = calls_as_text_dates(calls)
    cols = []
    for f in text.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (StructType, ArrayType)):
            c = F.to_json(c)
        cols.append(c.cast("string").alias(f.name))
    return text.select(*cols)


def export_calls(calls: DataFrame, path: str, fmt: str = "json", limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Write the newest calls to ``path`` as JSON (NULLs kept) or CSV with a header; returns the rows written."""
    fmt = fmt.lower()
    if fmt not in FORMATS:
        raise ValueError(f"unsupported export format {fmt!r}; use one of {FORMATS}")
    rows = newest_calls(calls, limit)
    if fmt == "json":
        out = calls_as_text_dates(rows)
        out.write.mode("errorifexists").option("ignoreNullFields", False).json(path)
    else:
        out = calls_as_csv_text(rows)
        (
            out.write.mode("errorifexists")
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    return out
