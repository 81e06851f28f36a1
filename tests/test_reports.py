"""Reports against their reference SQL (DuckDB) and hand-derived cases."""

from __future__ import annotations

import datetime as dt

import pytest

from confab import jobs, schemas
from confab.operators import reports
from tests.helpers import duck, norm_rows

ORDERED = {"top_hosts", "monthly_activity", "top_topics", "top_participants", "call_stats",
           "participant_activity", "topic_frequency", "call_child_counts", "recent_calls",
           "list_calls", "frequent_takeaways"}

CASES = {
    "basic_stats": reports.BASIC_STATS_SQL,
    "top_hosts": reports.TOP_HOSTS_SQL,
    "monthly_activity": reports.MONTHLY_ACTIVITY_SQL,
    "top_topics": reports.TOP_TOPICS_SQL,
    "topic_frequency": reports.TOPIC_FREQUENCY_SQL,
    "duration_distribution": reports.DURATION_DISTRIBUTION_SQL,
    "top_participants": reports.TOP_PARTICIPANTS_SQL,
    "participant_activity": reports.PARTICIPANT_ACTIVITY_SQL,
    "call_stats": reports.CALL_STATS_SQL,
    "host_statistics": reports.HOST_STATISTICS_SQL,
    "company_statistics": reports.COMPANY_STATISTICS_SQL,
    "table_stats": reports.TABLE_STATS_SQL,
    "call_child_counts": reports.CALL_CHILD_COUNTS_SQL,
    "child_count_mismatches": reports.CHILD_COUNT_MISMATCHES_SQL,
    "calls_summary": reports.CALLS_SUMMARY_SQL,
    "call_by_id": reports.CALL_BY_ID_SQL,
    "recent_calls": reports.RECENT_CALLS_SQL,
    "list_calls": reports.LIST_CALLS_SQL,
    "frequent_takeaways": reports.FREQUENT_TAKEAWAYS_SQL,
    "orphan_child_rows": reports.ORPHAN_CHILD_ROWS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    got = getattr(jobs, name)(spark, folder).collect()
    want = duck(folder).execute(CASES[name]).fetchall()
    ordered = name in ORDERED
    assert norm_rows(got, ordered) == norm_rows(want, ordered)


def _calls(spark, rows):
    """Made-up calls rows for the test: (id, host, company, minutes, participants, status, date)."""
    data = []
    for cid, host, company, minutes, roster, status, day in rows:
        parts = [(str(i), n, i == 0) for i, n in enumerate(roster)]
        data.append({
            "id": cid, "host_name": host, "company_domain": company, "duration_minutes": minutes,
            "participants_data": parts, "participant_count": len(parts), "status": status,
            "call_date": day, "title": f"t{cid}",
        })
    full = [{f.name: d.get(f.name) for f in schemas.CALLS.fields} for d in data]
    return spark.createDataFrame(full, schemas.CALLS)


def test_rosters_count_as_whole_ordered_lists(spark):
    d = dt.date(2025, 1, 1)
    calls = _calls(spark, [
        (1, "h", "c", 10, ["Ana", "Rui"], "extracted", d),
        (2, "h", "c", 20, ["Rui", "Ana"], "extracted", d),
        (3, "", None, None, [], "extracted", d),
        (4, None, "c", 5, ["Ana", "Rui"], "test", d),
    ])
    row = reports.basic_stats(calls).collect()[0]
    assert (row.total_calls, row.total_duration, row.avg_duration) == (3, 30, 15.0)
    assert (row.unique_hosts, row.unique_companies, row.unique_participants) == (2, 1, 3)


def test_duration_buckets(spark):
    d = dt.date(2025, 1, 1)
    calls = _calls(spark, [(i, "h", "c", m, [], "extracted", d) for i, m in enumerate([9, 10, 30, 31, None])])
    row = reports.duration_distribution(calls).collect()[0]
    assert tuple(row) == (1, 2, 1, 9, 31)
    empty = reports.duration_distribution(calls.limit(0)).collect()[0]
    assert tuple(empty) == (0, 0, 0, None, None)


def test_topic_average_skips_empty_points(spark):
    d = dt.date(2025, 1, 1)
    calls = _calls(spark, [(1, "h", "c", 10, [], "extracted", d), (2, "h", "c", 10, [], "extracted", d)])
    topics = spark.createDataFrame(
        [(1, "Plano", ["a", "b"], 0, None), (2, "Plano", [], 0, None)], schemas.CALL_TOPICS
    )
    row = reports.top_topics(calls, topics).collect()[0]
    assert (row.title, row.frequency, row.unique_calls, row.avg_points) == ("Plano", 2, 2, 2.0)


def test_fan_out_weights(spark):
    d = dt.date(2025, 1, 1)
    calls = _calls(spark, [(1, "h", "c", 10, [], "extracted", d)])
    parts = spark.createDataFrame([(1, "A", "Ana", True, None), (1, "B", "Rui", False, None)], schemas.CALL_PARTICIPANTS)
    topics = spark.createDataFrame([(1, f"t{i}", [], i, None) for i in range(3)], schemas.CALL_TOPICS)
    counts = reports.call_child_counts(calls, parts, topics).collect()[0]
    assert (counts.participant_count, counts.topic_count) == (6, 6)
    summary = reports.calls_summary(calls, parts, topics).collect()[0]
    assert summary.total_duration_minutes == 60 and summary.avg_duration_minutes == 10.0
    assert reports.calls_summary(calls, parts, topics.limit(0)).count() == 0


def test_recent_calls_boundary_is_inclusive(spark):
    calls = _calls(spark, [
        (1, "h", "c", 1, [], "test", dt.date(2025, 6, 1)),
        (2, "h", "c", 1, [], "extracted", dt.date(2025, 5, 31)),
        (3, "h", "c", 1, [], "failed", dt.date(2025, 8, 1)),
    ])
    assert [r.id for r in reports.recent_calls(calls, "2025-07-01", 30).collect()] == [3, 1]


def test_list_calls_offset_and_positions(spark):
    calls = _calls(spark, [(i, "h", "c", 1, [], "extracted", dt.date(2025, 1, 1 + i % 3)) for i in range(10)])
    page = reports.list_calls(calls, limit=3, offset=2).collect()
    full = reports.list_calls(calls, limit=10, offset=0).collect()
    assert [r.position for r in page] == [3, 4, 5]
    assert [r.id for r in page] == [r.id for r in full[2:5]]


def test_approx_counts_are_close(spark, sf001):
    exact = jobs.basic_stats(spark, sf001).collect()[0]
    approx = jobs.approx_unique_counts(spark, sf001).collect()[0]
    assert abs(approx.approx_hosts - exact.unique_hosts) <= 0.05 * exact.unique_hosts
    assert abs(approx.approx_companies - exact.unique_companies) <= 0.05 * exact.unique_companies


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    con = duck(sf001)
    got = {r.month: r for r in jobs.approx_duration_quantiles(spark, sf001).collect()}
    rows = con.execute(
        "SELECT CAST(date_trunc('month', call_date) AS DATE) m, list(duration_minutes ORDER BY duration_minutes) "
        "FROM calls WHERE status = 'extracted' AND duration_minutes IS NOT NULL GROUP BY 1"
    ).fetchall()
    import math

    for month, values in rows:
        r = got[month]
        assert r.calls == len(values)
        for q, v in [(0.5, r.p50), (0.9, r.p90)]:
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            slack = max(1, int(0.01 * len(values)))
            assert any(abs(k - target) <= slack for k in ranks)
