"""The combined analytics record behind the console, HTML and JSON reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from confab.operators import reports


def _ordered_array(df: DataFrame, keys: list[Column], fields: list[str], name: str) -> DataFrame:
    """One row holding the (bounded, top-k) rows of ``df`` as an array, in the order of ``keys``."""
    packed = df.select(F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)], F.struct(*fields).alias("v")).alias("x"))
    return packed.agg(F.array_sort(F.collect_list("x")).alias("_a")).select(
        F.transform("_a", lambda x: x["v"]).alias(name)
    )


def analytics_report(calls: DataFrame, participants: DataFrame, topics: DataFrame) -> DataFrame:
    """Basic stats, top hosts, monthly activity, top topics, duration buckets and top participants in one row.

    Each list is the complete, already bounded output of its report (k = 10,
    12, 10, 10), so the single row stays small however large the store is.
    """
    basic = reports.basic_stats(calls)
    hosts = _ordered_array(
        reports.top_hosts(calls),
        [-F.col("call_count"), F.col("host_name")],
        ["host_name", "call_count", "total_duration", "avg_duration", "avg_participants"],
        "top_hosts",
    )
    months = _ordered_array(
        reports.monthly_activity(calls),
        [-F.unix_date("month")],
        ["month", "call_count", "total_duration", "unique_hosts"],
        "monthly_activity",
    )
    topic_rows = _ordered_array(
        reports.top_topics(calls, topics),
        [-F.col("frequency"), F.col("title")],
        ["title", "frequency", "unique_calls", "avg_points"],
        "top_topics",
    )
    buckets = reports.duration_distribution(calls).select(
        F.struct("short_calls", "medium_calls", "long_calls", "min_duration", "max_duration").alias("duration_distribution")
    )
    people = _ordered_array(
        reports.top_participants(calls, participants),
        [-F.col("call_count"), F.col("name")],
        ["name", "call_count", "hosted_calls", "avg_call_duration"],
        "top_participants",
    )
    row = reports.combine_rows(basic, hosts, months, topic_rows, buckets, people)

    def as_list(name: str, df: DataFrame) -> Column:
        return F.coalesce(F.col(name), F.array().cast(df.schema[name].dataType)).alias(name)

    return row.select(
        F.coalesce("total_calls", F.lit(0)).cast("bigint").alias("total_calls"),
        "total_duration",
        "avg_duration",
        F.coalesce("unique_hosts", F.lit(0)).cast("bigint").alias("unique_hosts"),
        F.coalesce("unique_companies", F.lit(0)).cast("bigint").alias("unique_companies"),
        F.coalesce("unique_participants", F.lit(0)).cast("bigint").alias("unique_participants"),
        as_list("top_hosts", hosts),
        as_list("monthly_activity", months),
        as_list("top_topics", topic_rows),
        "duration_distribution",
        as_list("top_participants", people),
    )


def write_report(report: DataFrame, path: str) -> None:
    """Write the one-row report as a single JSON document (NULLs kept)."""
    report.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", False).json(path)
