"""File sources: saved pages, speech-to-text files, document files and a JSON manifest."""

from __future__ import annotations

import json
import os

from confab.operators import documents as D
from confab.operators import transcripts as T
from confab.sources import documents as docsrc
from confab.sources import pages as pagesrc
from confab.sources.documents import parse_documents
from confab.sources.tables import read_manifest_file, read_table


def test_page_files_read_whole_with_decoded_paths(spark, sf001, scratch):
    pages = read_table(spark, sf001, "call_pages").limit(5).collect()
    for r in pages:
        target = os.path.join(scratch, r.path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as fh:
            fh.write(r.html)
    got = pagesrc.read_page_files(spark, scratch).collect()
    by_tail = {g.path.split(scratch.rstrip("/") + "/", 1)[-1]: g.html for g in got}
    assert by_tail == {r.path: r.html for r in pages}
    ids = {pagesrc.read_pages(spark.createDataFrame([(p, None, "")], "path string, saved_at timestamp, html string")).first().call_id
           for p in by_tail}
    assert None not in ids


def test_transcript_files_equal_table_rows(spark, sf001, scratch):
    rows = read_table(spark, sf001, "transcripts").limit(4).collect()
    for r in rows:
        target = os.path.join(scratch, r.path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        body = {"audio_channels": r.audio_channels,
                "utterances": None if r.utterances is None else [u.asDict() for u in r.utterances]}
        with open(target, "w", encoding="utf-8") as fh:
            json.dump(body, fh, ensure_ascii=False, indent=2)
    files = pagesrc.read_transcript_files(spark, scratch)
    want = {r.path: r for r in T.assemble_transcript(read_table(spark, sf001, "transcripts")).collect()}
    got = {g.path.split(scratch.rstrip("/") + "/", 1)[-1]: g.transcript_text for g in T.assemble_transcript(files).collect()}
    assert got == {p: want[p].transcript_text for p in got}
    assert len(got) == 4


def test_document_files_parse_like_the_table(spark, sf001, scratch):
    rows = read_table(spark, sf001, "call_documents").dropDuplicates(["path"]).limit(8).collect()
    for r in rows:
        target = os.path.join(scratch, r.path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as fh:
            fh.write(r.body)
    files = docsrc.read_document_files(spark, scratch)
    got = {g.path.split(scratch.rstrip("/") + "/", 1)[-1]: g.reason for g in D.with_reject_reason(parse_documents(files)).collect()}
    table = spark.createDataFrame([(r.path, r.written_at, r.body) for r in rows], "path string, written_at timestamp, body string")
    want = {g.path: g.reason for g in D.with_reject_reason(parse_documents(table)).collect()}
    visible = {p: v for p, v in want.items() if not os.path.basename(p).startswith(("_", "."))}
    assert got == visible


def test_manifest_file_keeps_ids_as_text(spark, scratch):
    path = os.path.join(scratch, "manifest.json")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump([{"id": 342446955, "url": "https://calls.example/calls/1", "title": "Title - Video", "date": "Jul 1, 2025"},
                   {"id": "7", "url": None, "title": "x"}], fh)
    rows = read_manifest_file(spark, path).collect()
    assert rows[0].id == "342446955" and rows[0].duration is None
    from confab.operators.manifest import split_manifest

    entries, rejects = split_manifest(read_manifest_file(spark, path))
    assert [r.id for r in entries.collect()] == ["342446955"]
    assert [r.reason for r in rejects.collect()] == ["missing_url"]


def test_file_listing_skips_contents(spark, scratch):
    os.makedirs(os.path.join(scratch, "downloads", "2025-01-01 - 1"))
    with open(os.path.join(scratch, "downloads", "2025-01-01 - 1", "a b.html"), "w") as fh:
        fh.write("x" * 10)
    rows = pagesrc.list_files(spark, scratch).collect()
    assert len(rows) == 1 and rows[0].length == 10 and rows[0].path.endswith("2025-01-01 - 1/a b.html")
    plan = pagesrc.list_files(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("ReadSchema")[-1].split("\n")[0]
