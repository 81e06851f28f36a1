"""Side files of call documents, missing artifacts, ledger rows and child rows, against their plain meaning."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from pyspark.sql import functions as F

from confab import jobs, schemas
from confab.operators import documents, manifest, pages
from confab.plans import batch, unify

NOW = "2025-07-01T00:00:00Z"


def _tables(spark, folder, *names):
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in names]


def test_cue_side_files_hold_the_extracted_cues(spark, sf001, scratch):
    listed, call_pages, transcripts = _tables(spark, sf001, "call_manifest", "call_pages", "transcripts")
    found = unify.unify_calls(listed, call_pages, transcripts, extracted_at=NOW).persist()
    written = batch.write_call_documents(found, call_pages, transcripts, scratch)
    assert written.count() == found.count() > 0
    expected = pages.extract_cues(call_pages.join(found.select(F.col("page_path").alias("path")), "path", "left_semi"))
    rows = spark.read.schema(expected.schema).json(f"{scratch}/cues")
    assert rows.count() > 0 and rows.exceptAll(expected).isEmpty() and expected.exceptAll(rows).isEmpty()
    stored = spark.read.schema(schemas.DOCUMENT).json(f"{scratch}/final")
    assert stored.exceptAll(found.select(*unify.DOCUMENT_COLUMNS)).isEmpty()
    found.unpersist()


def test_missing_artifacts_are_those_without_a_file(spark):
    listed = spark.createDataFrame([(str(i), "u", "Title", None, "2025-01-18", None) for i in (1, 2)], schemas.MANIFEST)
    keys = {(r.id, r.kind): r.path for r in manifest.artifact_keys(listed).collect()}
    paths = [keys["1", "mp3"], keys["1", "html"], keys["2", "speakers_json"], "elsewhere/x.html"]
    files = spark.createDataFrame([(p, 1, dt.datetime(2025, 1, 1)) for p in paths], schemas.ARTIFACT_FILES)
    found = {r.id: (r.needs_audio, r.needs_transcript, r.needs_page) for r in manifest.missing_artifacts(listed, files).collect()}
    assert found == {"1": (False, True, False), "2": (True, False, True)}


def test_a_batch_adds_one_ledger_row_for_each_pending_call(spark, sf001, scratch):
    listed, ledger, call_pages, transcripts = _tables(spark, sf001, "call_manifest", "run_ledger", "call_pages", "transcripts")
    pending = {r.id for r in manifest.pending_calls(listed, ledger).collect()}
    done = {r.id: r.outcome for r in batch.process_manifest_batch(spark, listed, ledger, call_pages, transcripts, scratch, NOW).collect()}
    assert set(done) == pending and set(done.values()) == {"processed", "failed"}
    after = batch.ledger_state(spark, ledger, f"{scratch}/ledger")
    assert after.count() == ledger.count() + len(pending)
    still = {r.id for r in manifest.pending_calls(listed, after).collect()}
    assert still == {i for i, outcome in done.items() if outcome == "failed"}


def test_child_rows_of_a_document(spark):
    """Made-up document with a value in every list."""
    body = {
        "id": 7, "url": "u", "title": "t", "date_formatted": "2025-01-18",
        "participants": [{"speaker_id": "A", "name": "Ana", "is_host": True}, {"speaker_id": "B", "name": "Bo"}],
        "summary": {"purpose": "p", "key_takeaways": ["k0", "k1"], "topics": [{"title": "t0", "points": ["x"]}], "next_steps": ["s0"]},
        "questions": [{"speaker_id": "B", "question": "q0?"}],
    }
    table = spark.createDataFrame([("a.json", dt.datetime(2025, 1, 1), json.dumps(body))], schemas.CALL_DOCUMENTS)
    winners = documents.store_rows(table)[1]
    rows = lambda explode: sorted(tuple(r) for r in explode(winners).collect())
    assert rows(documents.explode_participants) == [(7, "A", "Ana", True), (7, "B", "Bo", False)]
    assert rows(documents.explode_topics) == [(7, "t0", ["x"], 0)]
    assert rows(documents.explode_takeaways) == [(7, "k0", 0), (7, "k1", 1)]
    assert rows(documents.explode_next_steps) == [(7, "s0", 0)]
    assert rows(documents.explode_questions) == [(7, "B", "q0?", 0)]


def test_digest_texts_are_written_by_several_tasks_from_one_parse(spark, scratch, monkeypatch):
    """Made-up pages of 60 calls: one file in each call's folder, whoever writes it."""
    page = '<div data-page="{&quot;props&quot;: {&quot;call&quot;: {&quot;id&quot;: %d, &quot;title&quot;: &quot;Plano&quot;}}}"></div>'
    rows = [(f"downloads/2025-01-01 - {i}/p.html", dt.datetime(2025, 1, 1), page % i) for i in range(60)]
    spark.createDataFrame(rows, "path string, saved_at timestamp, html string").write.parquet(f"{scratch}/call_pages.parquet")
    monkeypatch.setattr(jobs, "work_dir", lambda _, name: f"{scratch}/{name}")
    digest = jobs.call_digest(spark, scratch)
    assert sorted(r.call_id for r in digest.collect()) == list(range(60))
    assert "html" not in digest._jdf.queryExecution().executedPlan().toString()
    files = [path for path in Path(scratch, "digests").rglob("part-*") if path.is_file()]
    assert len(files) == len({path.parent for path in files}) == 60
    assert len({path.name.split("-")[1] for path in files}) > 1
