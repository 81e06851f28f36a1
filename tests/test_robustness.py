"""Long texts, stop words, odd white space and interrupted writes."""

from __future__ import annotations

import html
import json
import os
from html.entities import html5

import pytest
from pyspark.sql import functions as F

from confab import schemas
from confab.functions.text import decode_entities
from confab.operators import documents, manifest, pages, search, transcripts
from confab.sources.documents import parse_documents
from confab.streaming.extract import stream_transcript_stats


def test_documents_with_very_long_transcripts_are_accepted(spark):
    body = json.dumps({"id": 123456789, "url": "u", "title": "t", "date": "2025-01-01T00:00:00Z", "transcript_text": "x" * 21_000_000})
    raw = spark.createDataFrame([("a.json", None, body)], "path string, written_at timestamp, body string")
    row = parse_documents(raw).select("corrupt", F.length("transcript_text").alias("n")).first()
    assert (row.corrupt, row.n) == (False, 21_000_000)


def test_all_named_and_numeric_entities_are_decoded(spark):
    texts = [f"a &{name} b" for name in html5 if name.endswith(";")] + ["&#150; &#x80; &#233;", "&amp;euro;", "&unknown; & alone"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", decode_entities(F.col("t")).alias("d")).collect()
    assert [(r.t, r.d) for r in rows if r.d != html.unescape(r.t)] == []


def test_payload_may_start_with_a_line_feed(spark):
    page = '<div data-page="\n{&quot;props&quot;: {&quot;call&quot;: {&quot;id&quot;: 5}}}">'
    rows = spark.createDataFrame([("p", None, page)], "path string, saved_at timestamp, html string")
    assert pages.page_payload(rows).count() == 1


def test_ids_with_a_final_line_feed_are_rejected(spark):
    bodies = [json.dumps({"id": i, "url": "u", "title": "t", "date": "2025-01-01", "date_formatted": "2025-01-01"}) for i in ("123\n", "123")]
    raw = spark.createDataFrame([(b, None, b) for b in bodies], "path string, written_at timestamp, body string")
    assert sorted(r.reason or "" for r in documents.with_reject_reason(parse_documents(raw)).collect()) == ["", "bad_id"]


def test_processed_ids_are_compared_without_any_white_space(spark):
    listed = spark.createDataFrame([("1\t",), ("2",)], "id string")
    ledger = spark.createDataFrame([("1", "processed")], "id string, outcome string")
    assert [r.id for r in manifest.pending_calls(listed, ledger).collect()] == ["2"]


@pytest.mark.parametrize("query, same", [("proposta de cliente", "proposta cliente"), ("a proposta", "proposta"), ("de a", None)])
def test_stop_words_in_a_query_ask_for_nothing(spark, sf001, query, same):
    calls = spark.read.parquet(f"{sf001}/calls.parquet")
    found = lambda q: {r.call_id for r in search.match_calls(calls, search.query_index(calls, q), q).collect()}
    assert found(query) == (found(same) if same else set())
    assert not same or found(same)


def test_an_utterance_without_an_end_counts_no_time(spark):
    # Made-up utterances.
    said = [("A", None, 0, 1000, "x", None), ("A", None, 2000, None, "y", None)]
    rows = spark.createDataFrame([("1 - 123456789_speakers.json", None, None, said)], schemas.TRANSCRIPTS)
    assert transcripts.speaker_stats(rows).first().total_ms == 1000


def test_a_stream_without_files_gives_no_rows(spark, scratch):
    os.makedirs(f"{scratch}/in")
    assert stream_transcript_stats(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/progress").count() == 0
