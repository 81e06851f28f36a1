"""Queries with a reference SQL statement agree with it (DuckDB over the same tables)."""

from __future__ import annotations

import pytest

from confab import jobs
from confab.functions.durations import NORMALIZE_DURATIONS_SQL
from confab.operators import manifest, network, transcripts
from confab.sources.pages import READ_PAGES_SQL
from tests.helpers import duck, norm_rows

CASES = {
    "read_utterances": transcripts.READ_UTTERANCES_SQL,
    "speaker_stats": transcripts.SPEAKER_STATS_SQL,
    "chronological_transcript": transcripts.CHRONOLOGICAL_TRANSCRIPT_SQL,
    "assemble_transcript": transcripts.ASSEMBLE_TRANSCRIPT_SQL,
    "detect_questions": transcripts.DETECT_QUESTIONS_SQL,
    "read_manifest": manifest.READ_MANIFEST_SQL,
    "pending_calls": manifest.PENDING_CALLS_SQL,
    "collaboration_network": network.COLLABORATION_NETWORK_SQL,
    "normalize_durations": NORMALIZE_DURATIONS_SQL,
    "read_pages": READ_PAGES_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    got = getattr(jobs, name)(spark, folder).collect()
    want = duck(folder).execute(CASES[name]).fetchall()
    assert norm_rows(got) == norm_rows(want)
