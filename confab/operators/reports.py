"""Reports over the call store.

All reports read only the columns they need, so the wide ``raw_data`` and
transcript columns never leave the Parquet scan, and every aggregate is a
partial (map-side) aggregate followed by one shuffle on the group key.  Calls
are filtered to ``status = 'extracted'`` unless stated.  Ties in every top-k
are broken by the group key ascending, so results are deterministic.

Each report has a reference SQL text (DuckDB dialect, tables as views under
their own names) that states the same result independently; the tests compare
the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from confab.functions.dates import as_date_literal

EXTRACTED = "extracted"


def extracted(calls: DataFrame) -> DataFrame:
    return calls.filter(F.col("status") == EXTRACTED)


def month_of(col: Column) -> Column:
    return F.trunc(col, "month")


def combine_rows(*frames: DataFrame) -> DataFrame:
    """Merge one-row frames with disjoint columns into one row, without a join."""
    merged = frames[0]
    for frame in frames[1:]:
        merged = merged.unionByName(frame, allowMissingColumns=True)
    columns = []
    for frame in frames:
        columns.extend(frame.columns)
    return merged.agg(*[F.max(c).alias(c) for c in columns])


# --------------------------------------------------------------------------- headline numbers


def basic_stats(calls: DataFrame, participants: DataFrame | None = None, by: str = "roster") -> DataFrame:
    """Count, minutes, distinct hosts, companies and participant rosters of extracted calls.

    ``unique_participants`` counts distinct whole rosters (ordered lists), the
    empty roster included.  ``by="name"`` counts distinct participant names of
    the ``participants`` table instead, as the period summary does.
    """
    if by == "name":
        if participants is None:
            raise ValueError("by='name' needs the participants table")
        ids = extracted(calls).select(F.col("id").alias("call_id"))
        names = participants.join(ids, "call_id", "left_semi").agg(F.count_distinct("name").alias("unique_participants"))
        return combine_rows(basic_stats(calls).drop("unique_participants"), names)
    if by != "roster":
        raise ValueError("by must be 'roster' or 'name'")
    return extracted(calls).agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.sum("duration_minutes").cast("bigint").alias("total_duration"),
        F.avg("duration_minutes").alias("avg_duration"),
        F.count_distinct("host_name").alias("unique_hosts"),
        F.count_distinct("company_domain").alias("unique_companies"),
        F.count_distinct("participants_data").alias("unique_participants"),
    )


BASIC_STATS_SQL = """
SELECT count(*) AS total_calls,
       CAST(sum(duration_minutes) AS BIGINT) AS total_duration,
       avg(duration_minutes) AS avg_duration,
       count(DISTINCT host_name) AS unique_hosts,
       count(DISTINCT company_domain) AS unique_companies,
       count(DISTINCT participants_data) AS unique_participants
FROM calls WHERE status = 'extracted'
"""


def top_hosts(calls: DataFrame, k: int = 10) -> DataFrame:
    """The k hosts with the most extracted calls, with minutes and average participants."""
    return (
        extracted(calls)
        .filter(F.col("host_name").isNotNull())
        .groupBy("host_name")
        .agg(
            F.count(F.lit(1)).alias("call_count"),
            F.sum("duration_minutes").cast("bigint").alias("total_duration"),
            F.avg("duration_minutes").alias("avg_duration"),
            F.avg("participant_count").alias("avg_participants"),
        )
        .orderBy(F.desc("call_count"), F.asc("host_name"))
        .limit(k)
    )


TOP_HOSTS_SQL = """
SELECT host_name, count(*) AS call_count,
       CAST(sum(duration_minutes) AS BIGINT) AS total_duration,
       avg(duration_minutes) AS avg_duration,
       avg(participant_count) AS avg_participants
FROM calls WHERE status = 'extracted' AND host_name IS NOT NULL
GROUP BY host_name ORDER BY call_count DESC, host_name ASC LIMIT 10
"""


def monthly_activity(calls: DataFrame, k: int = 12) -> DataFrame:
    """Calls, minutes and distinct hosts for the latest k months that have extracted calls."""
    return (
        extracted(calls)
        .groupBy(month_of(F.col("call_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("call_count"),
            F.sum("duration_minutes").cast("bigint").alias("total_duration"),
            F.count_distinct("host_name").alias("unique_hosts"),
        )
        .orderBy(F.desc("month"))
        .limit(k)
    )


MONTHLY_ACTIVITY_SQL = """
SELECT CAST(date_trunc('month', call_date) AS DATE) AS month, count(*) AS call_count,
       CAST(sum(duration_minutes) AS BIGINT) AS total_duration,
       count(DISTINCT host_name) AS unique_hosts
FROM calls WHERE status = 'extracted'
GROUP BY 1 ORDER BY month DESC LIMIT 12
"""


def _topic_rows_of_extracted(calls: DataFrame, topics: DataFrame) -> DataFrame:
    ids = extracted(calls).select(F.col("id").alias("call_id"))
    return topics.join(ids, "call_id", "left_semi")


def _topic_counts(calls: DataFrame, topics: DataFrame, avg_name: str) -> DataFrame:
    return (
        _topic_rows_of_extracted(calls, topics)
        .groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("frequency"),
            F.count_distinct("call_id").alias("unique_calls"),
            F.avg(F.nullif(F.size("points"), F.lit(0))).alias(avg_name),
        )
    )


def top_topics(calls: DataFrame, topics: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent topic titles of extracted calls; empty point lists stay out of the average."""
    return _topic_counts(calls, topics, "avg_points").orderBy(F.desc("frequency"), F.asc("title")).limit(k)


TOP_TOPICS_SQL = """
SELECT t.title, count(*) AS frequency, count(DISTINCT t.call_id) AS unique_calls,
       avg(nullif(len(t.points), 0)) AS avg_points
FROM call_topics t
WHERE t.call_id IN (SELECT id FROM calls WHERE status = 'extracted')
GROUP BY t.title ORDER BY frequency DESC, title ASC LIMIT 10
"""


def topic_frequency(calls: DataFrame, topics: DataFrame) -> DataFrame:
    """Every topic title of extracted calls with its frequency, distinct calls and average points."""
    return _topic_counts(calls, topics, "avg_points_per_topic").orderBy(F.desc("frequency"), F.asc("title"))


TOPIC_FREQUENCY_SQL = """
SELECT t.title, count(*) AS frequency, count(DISTINCT t.call_id) AS unique_calls,
       avg(nullif(len(t.points), 0)) AS avg_points_per_topic
FROM call_topics t
WHERE t.call_id IN (SELECT id FROM calls WHERE status = 'extracted')
GROUP BY t.title ORDER BY frequency DESC, title ASC
"""


def duration_distribution(calls: DataFrame) -> DataFrame:
    """Short (<10), medium (10-30) and long (>30) extracted calls, with min and max minutes."""
    d = F.col("duration_minutes")
    return (
        extracted(calls)
        .filter(d.isNotNull())
        .agg(
            F.count_if(d < 10).alias("short_calls"),
            F.count_if(d.between(10, 30)).alias("medium_calls"),
            F.count_if(d > 30).alias("long_calls"),
            F.min(d).alias("min_duration"),
            F.max(d).alias("max_duration"),
        )
    )


DURATION_DISTRIBUTION_SQL = """
SELECT count(*) FILTER (WHERE duration_minutes < 10) AS short_calls,
       count(*) FILTER (WHERE duration_minutes BETWEEN 10 AND 30) AS medium_calls,
       count(*) FILTER (WHERE duration_minutes > 30) AS long_calls,
       min(duration_minutes) AS min_duration, max(duration_minutes) AS max_duration
FROM calls WHERE status = 'extracted' AND duration_minutes IS NOT NULL
"""


def _participant_rows_of_extracted(calls: DataFrame, participants: DataFrame) -> DataFrame:
    e = extracted(calls).select(F.col("id").alias("call_id"), "call_date", "duration_minutes")
    return participants.select("call_id", "name", "is_host").join(e, "call_id")


def top_participants(calls: DataFrame, participants: DataFrame, k: int = 10) -> DataFrame:
    """The k names on the most extracted-call participant rows (rows, not distinct calls)."""
    return (
        _participant_rows_of_extracted(calls, participants)
        .groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("call_count"),
            F.count_if(F.col("is_host")).alias("hosted_calls"),
            F.avg("duration_minutes").alias("avg_call_duration"),
        )
        .orderBy(F.desc("call_count"), F.asc("name"))
        .limit(k)
    )


TOP_PARTICIPANTS_SQL = """
SELECT p.name, count(*) AS call_count, count(*) FILTER (WHERE p.is_host) AS hosted_calls,
       avg(c.duration_minutes) AS avg_call_duration
FROM call_participants p JOIN calls c ON p.call_id = c.id
WHERE c.status = 'extracted'
GROUP BY p.name ORDER BY call_count DESC, name ASC LIMIT 10
"""


def participant_activity(calls: DataFrame, participants: DataFrame) -> DataFrame:
    """Every participant name over extracted calls: rows, hosted rows, first and last call, average minutes."""
    return (
        _participant_rows_of_extracted(calls, participants)
        .groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("call_count"),
            F.count_if(F.col("is_host")).alias("hosted_calls"),
            F.min("call_date").alias("first_call"),
            F.max("call_date").alias("last_call"),
            F.avg("duration_minutes").alias("avg_call_duration"),
        )
        .orderBy(F.desc("call_count"), F.asc("name"))
    )


PARTICIPANT_ACTIVITY_SQL = """
SELECT p.name, count(*) AS call_count, count(*) FILTER (WHERE p.is_host) AS hosted_calls,
       min(c.call_date) AS first_call, max(c.call_date) AS last_call,
       avg(c.duration_minutes) AS avg_call_duration
FROM call_participants p JOIN calls c ON p.call_id = c.id
WHERE c.status = 'extracted'
GROUP BY p.name ORDER BY call_count DESC, name ASC
"""


def call_stats(calls: DataFrame) -> DataFrame:
    """Monthly statistics of extracted calls, newest month first, every month."""
    return (
        extracted(calls)
        .groupBy(month_of(F.col("call_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total_calls"),
            F.avg("duration_minutes").alias("avg_duration_minutes"),
            F.avg("participant_count").alias("avg_participants"),
            F.count_distinct("host_name").alias("unique_hosts"),
            F.count_distinct("company_domain").alias("unique_companies"),
        )
        .orderBy(F.desc("month"))
    )


CALL_STATS_SQL = """
SELECT CAST(date_trunc('month', call_date) AS DATE) AS month, count(*) AS total_calls,
       avg(duration_minutes) AS avg_duration_minutes, avg(participant_count) AS avg_participants,
       count(DISTINCT host_name) AS unique_hosts, count(DISTINCT company_domain) AS unique_companies
FROM calls WHERE status = 'extracted'
GROUP BY 1 ORDER BY month DESC
"""


def host_statistics(calls: DataFrame, host: str | None = None) -> DataFrame:
    """Per-host totals over extracted calls; ``host`` selects one host exactly."""
    rows = extracted(calls).filter(F.col("host_name").isNotNull())
    if host is not None:
        rows = rows.filter(F.col("host_name") == F.lit(host))
    return rows.groupBy("host_name").agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.sum("duration_minutes").cast("bigint").alias("total_duration"),
        F.avg("duration_minutes").alias("avg_duration"),
        F.avg("participant_count").alias("avg_participants"),
        F.min("call_date").alias("first_call"),
        F.max("call_date").alias("last_call"),
        F.count_distinct("company_domain").alias("unique_companies"),
    )


HOST_STATISTICS_SQL = """
SELECT host_name, count(*) AS total_calls, CAST(sum(duration_minutes) AS BIGINT) AS total_duration,
       avg(duration_minutes) AS avg_duration, avg(participant_count) AS avg_participants,
       min(call_date) AS first_call, max(call_date) AS last_call,
       count(DISTINCT company_domain) AS unique_companies
FROM calls WHERE status = 'extracted' AND host_name IS NOT NULL
GROUP BY host_name
"""


def company_statistics(calls: DataFrame, domain: str | None = None) -> DataFrame:
    """Per-company-domain totals over extracted calls; ``domain`` selects one domain exactly."""
    rows = extracted(calls).filter(F.col("company_domain").isNotNull())
    if domain is not None:
        rows = rows.filter(F.col("company_domain") == F.lit(domain))
    return rows.groupBy("company_domain").agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.sum("duration_minutes").cast("bigint").alias("total_duration"),
        F.avg("duration_minutes").alias("avg_duration"),
        F.count_distinct("host_name").alias("unique_hosts"),
        F.min("call_date").alias("first_call"),
        F.max("call_date").alias("last_call"),
    )


COMPANY_STATISTICS_SQL = """
SELECT company_domain, count(*) AS total_calls, CAST(sum(duration_minutes) AS BIGINT) AS total_duration,
       avg(duration_minutes) AS avg_duration, count(DISTINCT host_name) AS unique_hosts,
       min(call_date) AS first_call, max(call_date) AS last_call
FROM calls WHERE status = 'extracted' AND company_domain IS NOT NULL
GROUP BY company_domain
"""


def table_stats(calls: DataFrame, participants: DataFrame, topics: DataFrame) -> DataFrame:
    """Row counts of calls (any status), participant rows and topic rows."""
    return combine_rows(
        calls.agg(F.count(F.lit(1)).alias("total_calls")),
        participants.agg(F.count(F.lit(1)).alias("total_participants")),
        topics.agg(F.count(F.lit(1)).alias("total_topics")),
    )


TABLE_STATS_SQL = """
SELECT (SELECT count(*) FROM calls) AS total_calls,
       (SELECT count(*) FROM call_participants) AS total_participants,
       (SELECT count(*) FROM call_topics) AS total_topics
"""


# --------------------------------------------------------------------------- child counts and fan-out


def child_counts(participants: DataFrame, topics: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Participant rows and topic rows per call id (pre-aggregated before any join)."""
    p = participants.groupBy("call_id").agg(F.count(F.lit(1)).alias("p_rows"))
    t = topics.groupBy("call_id").agg(F.count(F.lit(1)).alias("t_rows"))
    return p, t


def _with_child_counts(calls: DataFrame, participants: DataFrame, topics: DataFrame) -> DataFrame:
    p, t = child_counts(participants, topics)
    return (
        calls.join(p.withColumnRenamed("call_id", "id"), "id", "left")
        .join(t.withColumnRenamed("call_id", "id"), "id", "left")
        .withColumn("p_rows", F.coalesce("p_rows", F.lit(0)).cast("bigint"))
        .withColumn("t_rows", F.coalesce("t_rows", F.lit(0)).cast("bigint"))
    )


def call_child_counts(
    calls: DataFrame, participants: DataFrame, topics: DataFrame, k: int = 10, fanout: bool = True
) -> DataFrame:
    """Ten extracted calls with participant and topic counts as two left joins multiply them.

    With P participant rows and T topic rows the joined row count gives
    ``P * max(T, 1)`` and ``T * max(P, 1)``; both are computed from per-call
    counts, so no call is ever expanded to P x T rows.  The ``k`` calls are
    chosen first, and only their children are counted.
    """
    e = extracted(calls).select("id", "title", "host_name").orderBy("id", "title", "host_name").limit(k)
    wanted = F.broadcast(e.select(F.col("id").alias("call_id")))
    c = _with_child_counts(e, *(rows.join(wanted, "call_id", "left_semi") for rows in (participants, topics)))
    if not fanout:
        return c.select(
            "id", "title", "host_name", F.col("p_rows").alias("participant_count"), F.col("t_rows").alias("topic_count")
        ).orderBy("id").limit(k)
    return (
        c.select(
            "id",
            "title",
            "host_name",
            (F.col("p_rows") * F.greatest("t_rows", F.lit(1))).alias("participant_count"),
            (F.col("t_rows") * F.greatest("p_rows", F.lit(1))).alias("topic_count"),
        )
        .orderBy("id")
        .limit(k)
    )


CALL_CHILD_COUNTS_SQL = """
SELECT c.id, c.title, c.host_name, count(p.call_id) AS participant_count, count(t.call_id) AS topic_count
FROM calls c
LEFT JOIN call_participants p ON p.call_id = c.id
LEFT JOIN call_topics t ON t.call_id = c.id
WHERE c.status = 'extracted'
GROUP BY c.id, c.title, c.host_name
ORDER BY c.id LIMIT 10
"""


def child_count_mismatches(calls: DataFrame, participants: DataFrame, topics: DataFrame) -> DataFrame:
    """Calls (any status) whose stored participant or topic count disagrees with their child rows."""
    c = _with_child_counts(calls.select("id", "participant_count", "topics_count"), participants, topics)
    pc = F.coalesce("participant_count", F.lit(0))
    tc = F.coalesce("topics_count", F.lit(0))
    return c.filter((pc != F.col("p_rows")) | (tc != F.col("t_rows"))).select(
        "id",
        "participant_count",
        F.col("p_rows").alias("participant_rows"),
        "topics_count",
        F.col("t_rows").alias("topic_rows"),
    )


CHILD_COUNT_MISMATCHES_SQL = """
WITH p AS (SELECT call_id, count(*) AS n FROM call_participants GROUP BY call_id),
     t AS (SELECT call_id, count(*) AS n FROM call_topics GROUP BY call_id)
SELECT c.id, c.participant_count, coalesce(p.n, 0) AS participant_rows,
       c.topics_count, coalesce(t.n, 0) AS topic_rows
FROM calls c LEFT JOIN p ON p.call_id = c.id LEFT JOIN t ON t.call_id = c.id
WHERE coalesce(c.participant_count, 0) <> coalesce(p.n, 0)
   OR coalesce(c.topics_count, 0) <> coalesce(t.n, 0)
"""


def calls_summary(
    calls: DataFrame,
    participants: DataFrame,
    topics: DataFrame,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    fanout: bool = True,
) -> DataFrame:
    """Period summary of extracted calls with the fan-out of a calls x participants x topics join.

    A call with P participant rows and T topic rows weighs
    ``w = max(P,1) * max(T,1)``: minutes are summed w times, the average
    divides by the summed weight, the most active host has the greatest
    weight and the most discussed topic the greatest sum of ``max(P,1)`` over
    its rows.  The weights come from per-call counts, so nothing is expanded.
    No row is returned when no selected call has a host or a topic.
    ``fanout=False`` counts every call, and every topic row, once.
    """
    sel = extracted(calls)
    if start is not None:
        sel = sel.filter(F.col("call_date") >= as_date_literal(start))
    if end is not None:
        sel = sel.filter(F.col("call_date") <= as_date_literal(end))
    sel = sel.select("id", "duration_minutes", "host_name", "company_domain")
    weight = F.greatest("p_rows", F.lit(1)) * F.greatest("t_rows", F.lit(1)) if fanout else F.lit(1).cast("bigint")
    weighted = _with_child_counts(sel, participants, topics).withColumn("w", weight)
    totals = weighted.agg(
        F.count_distinct("id").alias("total_calls"),
        F.sum(F.col("w") * F.col("duration_minutes")).cast("bigint").alias("total_duration_minutes"),
        (
            F.sum(F.col("w") * F.col("duration_minutes"))
            / F.sum(F.when(F.col("duration_minutes").isNotNull(), F.col("w")))
        ).alias("avg_duration_minutes"),
        F.count_distinct("host_name").alias("unique_hosts"),
        F.count_distinct("company_domain").alias("unique_companies"),
    )
    sel_ids = sel.select(F.col("id").alias("call_id"))
    names = (
        participants.join(sel_ids, "call_id", "left_semi")
        .agg(F.count_distinct("name").alias("unique_participants"))
    )
    top_host = (
        weighted.filter(F.col("host_name").isNotNull())
        .groupBy("host_name")
        .agg(F.sum("w").alias("weight"))
        .orderBy(F.desc("weight"), F.asc("host_name"))
        .limit(1)
        .select(F.col("host_name").alias("most_active_host"))
    )
    topic_weight = F.greatest("p_rows", F.lit(1)) if fanout else F.lit(1).cast("bigint")
    p_weight = weighted.select(F.col("id").alias("call_id"), topic_weight.alias("pw"))
    top_topic = (
        topics.select("call_id", "title")
        .join(p_weight, "call_id")
        .groupBy("title")
        .agg(F.sum("pw").alias("weight"))
        .orderBy(F.desc("weight"), F.asc("title"))
        .limit(1)
        .select(F.col("title").alias("most_discussed_topic"))
    )
    row = combine_rows(totals, names, top_host, top_topic)
    return row.filter(F.col("most_active_host").isNotNull() & F.col("most_discussed_topic").isNotNull()).select(
        "total_calls",
        "total_duration_minutes",
        "avg_duration_minutes",
        "unique_participants",
        "unique_hosts",
        "unique_companies",
        "most_active_host",
        "most_discussed_topic",
    )


CALLS_SUMMARY_SQL = """
WITH j AS (
  SELECT c.id, c.duration_minutes, c.host_name, c.company_domain, p.name AS pname, t.title AS ttitle
  FROM calls c
  LEFT JOIN call_participants p ON p.call_id = c.id
  LEFT JOIN call_topics t ON t.call_id = c.id
  WHERE c.status = 'extracted'
), h AS (
  SELECT host_name FROM j WHERE host_name IS NOT NULL
  GROUP BY host_name ORDER BY count(*) DESC, host_name ASC LIMIT 1
), tp AS (
  SELECT ttitle FROM j WHERE ttitle IS NOT NULL
  GROUP BY ttitle ORDER BY count(*) DESC, ttitle ASC LIMIT 1
)
SELECT count(DISTINCT j.id) AS total_calls,
       CAST(sum(j.duration_minutes) AS BIGINT) AS total_duration_minutes,
       avg(j.duration_minutes) AS avg_duration_minutes,
       count(DISTINCT j.pname) AS unique_participants,
       count(DISTINCT j.host_name) AS unique_hosts,
       count(DISTINCT j.company_domain) AS unique_companies,
       (SELECT host_name FROM h) AS most_active_host,
       (SELECT ttitle FROM tp) AS most_discussed_topic
FROM j
HAVING (SELECT count(*) FROM h) > 0 AND (SELECT count(*) FROM tp) > 0
"""


def monthly_call_summaries(calls: DataFrame, participants: DataFrame, topics: DataFrame) -> DataFrame:
    """``month`` and the ``calls_summary`` row of each month with extracted calls, a host and a topic.

    One pass over all months: calls are weighed once, and each month's most active
    host and most discussed topic are minima over totals, not sorted lists.
    """
    month = F.trunc("call_date", "month").alias("month")
    sel = extracted(calls).where("call_date is not null").select("id", "duration_minutes", "host_name", "company_domain", month)
    one = F.lit(1)
    weighted = _with_child_counts(sel, participants, topics).withColumn("w", F.greatest("p_rows", one) * F.greatest("t_rows", one))
    minutes = F.sum(F.col("w") * F.col("duration_minutes"))
    totals = weighted.groupBy("month").agg(
        F.count_distinct("id").alias("total_calls"),
        minutes.cast("bigint").alias("total_duration_minutes"),
        (minutes / F.sum(F.when(F.col("duration_minutes").isNotNull(), F.col("w")))).alias("avg_duration_minutes"),
        F.count_distinct("host_name").alias("unique_hosts"),
        F.count_distinct("company_domain").alias("unique_companies"),
    )
    months = weighted.select(F.col("id").alias("call_id"), "month", F.greatest("p_rows", one).alias("w"))
    names = participants.select("call_id", "name").join(months, "call_id").groupBy("month").agg(F.count_distinct("name").alias("unique_participants"))

    def heaviest(rows: DataFrame, value: str, name: str) -> DataFrame:
        sums = rows.where(F.col(value).isNotNull()).groupBy("month", value).agg(F.sum("w").alias("w"))
        return sums.groupBy("month").agg(F.min(F.struct((-F.col("w")).alias("w"), F.col(value).alias("v")))["v"].alias(name))

    hosts = heaviest(weighted, "host_name", "most_active_host")
    titles = heaviest(topics.select("call_id", "title").join(months, "call_id"), "title", "most_discussed_topic")
    return totals.join(names, "month", "left").join(hosts, "month").join(titles, "month").select(
        "month", "total_calls", "total_duration_minutes", "avg_duration_minutes", F.coalesce("unique_participants", F.lit(0)).alias("unique_participants"),
        "unique_hosts", "unique_companies", "most_active_host", "most_discussed_topic",
    )


# --------------------------------------------------------------------------- lookups and listings


def call_by_id(calls: DataFrame, call_id: int | None = None) -> DataFrame:
    """One stored call by id, any status; by default the smallest id."""
    cols = [
        "id", "uuid", "url", "title", "call_date", "duration_minutes",
        "host_name", "company_domain", "participant_count", "status",
    ]
    if call_id is None:
        # As a literal, the id lets the scan skip files and row groups.
        call_id = calls.agg(F.min("id")).first()[0]
    return calls.filter(F.col("id") == F.lit(call_id)).select(*cols)


CALL_BY_ID_SQL = """
SELECT id, uuid, url, title, call_date, duration_minutes, host_name, company_domain, participant_count, status
FROM calls WHERE id = (SELECT min(id) FROM calls)
"""


def recent_calls(calls: DataFrame, as_of: str | dt.date = "2025-07-01", days: int = 30) -> DataFrame:
    """Calls of any status dated on or after ``as_of - days``, newest first."""
    return (
        calls.filter(F.col("call_date") >= F.date_sub(as_date_literal(as_of), days))
        .select("id", "title", "call_date", "host_name", "duration_minutes", "status")
        .orderBy(F.desc("call_date"), F.asc("id"))
    )


RECENT_CALLS_SQL = """
SELECT id, title, call_date, host_name, duration_minutes, status
FROM calls WHERE call_date >= DATE '2025-07-01' - INTERVAL 30 DAY
ORDER BY call_date DESC, id ASC
"""


def list_calls(calls: DataFrame, limit: int = 100, offset: int = 0) -> DataFrame:
    """One page of calls, newest first (ties by id), with its 1-based position.

    Only the first ``offset + limit`` rows are ever sorted together (a
    bounded top-k), and positions are numbered inside that bounded set.
    """
    order = [F.desc("call_date"), F.asc("id")]
    top = calls.select("id", "title", "call_date", "host_name", "duration_minutes", "status").orderBy(*order).limit(
        offset + limit
    )
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return numbered.filter(F.col("position") > offset).select(
        "position", "id", "title", "call_date", "host_name", "duration_minutes", "status"
    ).orderBy("position")


LIST_CALLS_SQL = """
SELECT row_number() OVER (ORDER BY call_date DESC, id ASC) AS position,
       id, title, call_date, host_name, duration_minutes, status
FROM calls ORDER BY position LIMIT 100
"""


# --------------------------------------------------------------------------- advertised extras


def frequent_takeaways(calls: DataFrame, k: int = 10) -> DataFrame:
    """The k key-takeaway texts found most often in extracted calls' summaries."""
    items = extracted(calls).select("id", F.explode("summary_data.key_takeaways").alias("takeaway"))
    return (
        items.filter(F.col("takeaway").isNotNull())
        .groupBy("takeaway")
        .agg(F.count(F.lit(1)).alias("frequency"), F.count_distinct("id").alias("unique_calls"))
        .orderBy(F.desc("frequency"), F.asc("takeaway"))
        .limit(k)
    )


FREQUENT_TAKEAWAYS_SQL = """
WITH items AS (
  SELECT id, unnest(summary_data.key_takeaways) AS takeaway
  FROM calls WHERE status = 'extracted'
)
SELECT takeaway, count(*) AS frequency, count(DISTINCT id) AS unique_calls
FROM items WHERE takeaway IS NOT NULL
GROUP BY takeaway ORDER BY frequency DESC, takeaway ASC LIMIT 10
"""


def approx_unique_counts(calls: DataFrame, participants: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct hosts, companies and participant names of extracted calls.

    Each estimate is a mergeable sketch, so the cost is one pass and a few
    kilobytes of state per task however large the store grows.
    """
    e = extracted(calls)
    hosts = e.agg(
        F.approx_count_distinct("host_name", rsd).cast("double").alias("approx_hosts"),
        F.approx_count_distinct("company_domain", rsd).cast("double").alias("approx_companies"),
    )
    names = participants.join(e.select(F.col("id").alias("call_id")), "call_id", "left_semi").agg(
        F.approx_count_distinct("name", rsd).cast("double").alias("approx_participant_names")
    )
    return combine_rows(hosts, names)


def approx_duration_quantiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month, the approximate median and 90th percentile of extracted calls' minutes.

    ``percentile_approx`` keeps a bounded summary per group, so a month with a
    third of all calls costs the same memory as any other.
    """
    q = F.percentile_approx("duration_minutes", [0.5, 0.9], accuracy)
    return (
        extracted(calls)
        .filter(F.col("duration_minutes").isNotNull())
        .groupBy(month_of(F.col("call_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("calls"), q.alias("q"))
        .select("month", "calls", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
        .orderBy("month")
    )


def orphan_child_rows(calls: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose ``call_id`` has no calls row: ``table, call_id, rows`` per table and call.

    Each child table is anti-joined with the call ids (never expanded), so
    the check costs one pass over every table.
    """
    ids = calls.select(F.col("id").alias("call_id"))
    out = None
    for name, df in children.items():
        part = (
            df.select("call_id")
            .join(ids, "call_id", "left_anti")
            .groupBy("call_id")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table"), "call_id", "rows")
        )
        out = part if out is None else out.unionByName(part)
    return out


ORPHAN_CHILD_ROWS_SQL = """
SELECT 'call_participants' AS "table", call_id, count(*) AS "rows" FROM call_participants
WHERE call_id NOT IN (SELECT id FROM calls WHERE id IS NOT NULL) GROUP BY call_id
UNION ALL
SELECT 'call_topics' AS "table", call_id, count(*) AS "rows" FROM call_topics
WHERE call_id NOT IN (SELECT id FROM calls WHERE id IS NOT NULL) GROUP BY call_id
"""
