"""Physical-plan properties: pruning, pushdown, and map-only operators that never shuffle."""

from __future__ import annotations

import pytest

from confab import jobs
from confab.operators import reports
from confab.operators import transcripts as T
from confab.operators import pages as P
from confab.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["top_hosts", "basic_stats", "monthly_activity", "call_stats", "host_statistics", "company_statistics",
     "duration_distribution", "calls_summary", "top_participants", "top_topics", "call_child_counts"],
)
def test_reports_never_read_wide_columns(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert "ReadSchema" in text
    for wide in ["raw_data", "transcript_data", "summary_data"]:
        assert wide not in text, f"{name} reads {wide}"


def test_status_and_date_filters_reach_the_scan(spark, sf001):
    assert "EqualTo(status,extracted)" in plan(jobs.top_hosts(spark, sf001))
    assert "GreaterThanOrEqual(call_date" in plan(jobs.recent_calls(spark, sf001))
    calls = read_table(spark, sf001, "calls")
    assert "EqualTo(id,100000000)" in plan(reports.call_by_id(calls, 100000000))


def test_top_k_is_a_bounded_sort(spark, sf001):
    assert "TakeOrderedAndProject" in plan(jobs.top_hosts(spark, sf001))
    assert "TakeOrderedAndProject" in plan(jobs.list_calls(spark, sf001))


@pytest.mark.parametrize(
    "build",
    [
        lambda t, p: T.speaker_stats(t),
        lambda t, p: T.chronological_transcript(t),
        lambda t, p: T.assemble_transcript(t),
        lambda t, p: T.detect_questions(t),
        lambda t, p: T.speaker_turns(p),
        lambda t, p: P.extract_cues(p),
        lambda t, p: P.extract_call_metadata(p),
        lambda t, p: P.transcript_preview(p),
        lambda t, p: P.call_digest(p),
    ],
)
def test_per_file_operators_do_not_shuffle(spark, sf001, build):
    t = read_table(spark, sf001, "transcripts")
    p = read_table(spark, sf001, "call_pages")
    text = plan(build(t, p))
    assert "Exchange" not in text and "Window" not in text


def test_search_reads_only_query_terms(spark, sf001, scratch):
    from confab.operators import search

    calls = read_table(spark, sf001, "calls")
    search.build_search_index(calls).write.parquet(f"{scratch}/index")
    index = spark.read.parquet(f"{scratch}/index")
    text = plan(search.match_calls(calls, index, "proposta"))
    assert "In(term" in text or "EqualTo(term" in text


def test_texts_are_cut_into_words_before_python_gets_them(spark, sf001):
    """What a Python worker holds at a time must not grow with the length of transcripts."""
    from confab.operators import search

    steps = plan(search.build_search_index(read_table(spark, sf001, "calls")))
    assert steps.index("ArrowEvalPython") < steps.index("Generate explode")


@pytest.mark.parametrize("name", ["top_hosts", "host_statistics", "top_topics", "top_participants", "collaboration_network"])
def test_hot_key_groupings_combine_before_the_shuffle(spark, sf001, name):
    """A host, title or name holding a third of all rows reaches the shuffle as one partial row per task."""
    text = plan(getattr(jobs, name)(spark, sf001))
    assert "partial_count" in text or "partial_sum" in text


def test_document_versions_combine_before_the_shuffle(spark, sf001):
    from confab.operators import documents as D

    winners = D.store_rows(read_table(spark, sf001, "call_documents"))[1]
    assert "partial_max_by" in plan(winners)
