"""Caller-supplied, parameterised SQL over the store tables and report views."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from confab.operators import reports

REPORT_VIEWS = {
    "call_stats": lambda t: reports.call_stats(t["calls"]),
    "participant_activity": lambda t: reports.participant_activity(t["calls"], t["call_participants"]),
    "topic_frequency": lambda t: reports.topic_frequency(t["calls"], t["call_topics"]),
}


SUMMARY_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION calls_summary(first_day DATE, last_day DATE)
RETURNS TABLE(total_calls BIGINT, total_duration_minutes BIGINT, avg_duration_minutes DOUBLE, unique_participants BIGINT,
              unique_hosts BIGINT, unique_companies BIGINT, most_active_host STRING, most_discussed_topic STRING)
COMMENT 'Summary of the extracted calls from first_day to last_day, both included; NULL leaves a side open'
RETURN
WITH weighted AS (
  SELECT c.id, c.duration_minutes, c.host_name, c.company_domain, greatest(coalesce(p.n, 0), 1) AS pw,
         greatest(coalesce(p.n, 0), 1) * greatest(coalesce(t.n, 0), 1) AS w
  FROM calls c
  LEFT JOIN (SELECT call_id, count(*) AS n FROM call_participants GROUP BY call_id) p ON p.call_id = c.id
  LEFT JOIN (SELECT call_id, count(*) AS n FROM call_topics GROUP BY call_id) t ON t.call_id = c.id
  WHERE c.status = 'extracted'
    AND (calls_summary.first_day IS NULL OR c.call_date >= calls_summary.first_day)
    AND (calls_summary.last_day IS NULL OR c.call_date <= calls_summary.last_day)
), totals AS (
  SELECT count(DISTINCT id) AS total_calls, CAST(sum(w * duration_minutes) AS BIGINT) AS minutes,
         sum(w * duration_minutes) / sum(CASE WHEN duration_minutes IS NOT NULL THEN w END) AS average,
         count(DISTINCT host_name) AS hosts, count(DISTINCT company_domain) AS companies
  FROM weighted
), names AS (
  SELECT count(DISTINCT p.name) AS names FROM call_participants p JOIN weighted ON p.call_id = id
), host AS (
  SELECT min_by(host_name, struct(-w, host_name)) AS host_name
  FROM (SELECT host_name, sum(w) AS w FROM weighted WHERE host_name IS NOT NULL GROUP BY host_name)
), topic AS (
  SELECT min_by(title, struct(-w, title)) AS title
  FROM (SELECT t.title, sum(pw) AS w FROM call_topics t JOIN weighted ON t.call_id = id WHERE t.title IS NOT NULL GROUP BY t.title)
)
SELECT total_calls, minutes, CAST(average AS DOUBLE), names, hosts, companies, host_name, title
FROM totals CROSS JOIN names CROSS JOIN host CROSS JOIN topic
WHERE host_name IS NOT NULL AND title IS NOT NULL
"""


def register_summary_function(spark: SparkSession) -> None:
    """Makes ``SELECT * FROM calls_summary(first_day, last_day)`` work over the registered store views."""
    spark.sql(SUMMARY_FUNCTION_SQL)


def register_store_views(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Temporary views of every given table plus the three report views; returns their names."""
    names = []
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        names.append(name)
    if {"calls", "call_participants", "call_topics"} <= tables.keys():
        for name, build in REPORT_VIEWS.items():
            build(tables).createOrReplaceTempView(name)
            names.append(name)
    return names


def sql_query(spark: SparkSession, statement: str, args: dict[str, Any] | None = None) -> DataFrame:
    """All rows of a parameterised statement (named ``:markers`` bound from ``args``)."""
    return spark.sql(statement, args or {})


def sql_single(spark: SparkSession, statement: str, args: dict[str, Any] | None = None) -> Row | None:
    """The first row of a parameterised statement, or None."""
    rows = sql_query(spark, statement, args).limit(1).collect()
    return rows[0] if rows else None
