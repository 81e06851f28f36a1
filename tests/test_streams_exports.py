"""Streams equal their batch versions across restarts; exports round-trip."""

from __future__ import annotations

import csv
import json
import os

from pyspark.sql import functions as F

from confab import jobs, schemas
from confab.operators import pages as P
from confab.operators import transcripts as T
from confab.plans import export
from confab.plans import store as ST
from confab.sources.tables import read_table
from confab.streaming import extract, ingest

NOW = "2025-07-01T00:00:00Z"


def _split(df, folder, parts, prefix):
    """Write ``df`` as several files so a stream sees several micro-batches."""
    rows = df.withColumn("_k", F.abs(F.hash("path")) % parts)
    for k in range(parts):
        rows.filter(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(f"{folder}/tmp{k}")
        src = [f for f in os.listdir(f"{folder}/tmp{k}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/tmp{k}/{src}", f"{folder}/{prefix}{k:02d}.parquet")


def test_page_stream_equals_batch_across_restart(spark, sf001, scratch):
    pages = read_table(spark, sf001, "call_pages")
    src = f"{scratch}/src"
    os.makedirs(src)
    _split(pages, src, 4, "pages_")
    ck, out = f"{scratch}/ck", f"{scratch}/out"
    extract.stream_page_extraction(spark, src, out, ck, pattern="pages_0[01].parquet", max_files_per_trigger=1)
    got = extract.stream_page_extraction(spark, src, out, ck, pattern="pages_*.parquet", max_files_per_trigger=1)
    want = P.extract_call_metadata(pages).select(*extract.PAGE_COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    rejects = spark.read.parquet(f"{out}/rejects").count()
    assert rejects == pages.count() - want.count()


def test_transcript_stream_equals_batch(spark, sf001, scratch):
    tr = read_table(spark, sf001, "transcripts")
    src = f"{scratch}/src"
    os.makedirs(src)
    _split(tr, src, 3, "tr_")
    got = extract.stream_transcript_stats(spark, src, f"{scratch}/out", f"{scratch}/ck", pattern="tr_*.parquet",
                                          max_files_per_trigger=1)
    again = extract.stream_transcript_stats(spark, src, f"{scratch}/out", f"{scratch}/ck", pattern="tr_*.parquet")
    want = T.speaker_stats(tr).select(*extract.SPEAKER_SUMMARY_COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert again.count() == want.count()


def test_incremental_ingest_equals_one_import(spark, sf001, scratch):
    docs = read_table(spark, sf001, "call_documents")
    src = f"{scratch}/src"
    os.makedirs(src)
    _split(docs, src, 4, "docs_")
    tables = [read_table(spark, sf001, name) for name in ("calls", "call_participants", "call_topics")]
    streamed = ST.CallStore.create(spark, f"{scratch}/s1", *tables, NOW)
    ingest.incremental_ingest(spark, src, streamed, f"{scratch}/ck", f"{scratch}/ledger", NOW,
                              pattern="docs_0[0-1].parquet", max_files_per_trigger=1)
    got = ingest.incremental_ingest(spark, src, streamed, f"{scratch}/ck", f"{scratch}/ledger", NOW,
                                    pattern="docs_*.parquet", max_files_per_trigger=1)
    once = ST.CallStore.create(spark, f"{scratch}/s2", *tables, NOW)
    ST.import_documents(once, docs, NOW)
    want = once.table("calls").select(*ingest.RESULT_COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    a, b = streamed.tables(), once.tables()
    for name in ["call_participants", "call_topics", "call_questions", "search_index"]:
        assert a[name].exceptAll(b[name]).count() == 0 and b[name].exceptAll(a[name]).count() == 0
    ledger = spark.read.parquet(f"{scratch}/ledger")
    assert ledger.count() == docs.count()


def test_export_json_and_csv_round_trip(spark, sf001, scratch):
    calls = read_table(spark, sf001, "calls")
    rows = export.export_calls(calls, f"{scratch}/json", "json", limit=50).collect()
    assert len(rows) == 50
    assert [r.id for r in rows] == [r.id for r in calls.orderBy(F.desc("call_date"), "id").limit(50).collect()]
    text = "".join(open(os.path.join(f"{scratch}/json", f), encoding="utf-8").read()
                   for f in sorted(os.listdir(f"{scratch}/json")) if f.endswith(".json"))
    first = json.loads(text.splitlines()[0])
    assert set(first) == {f.name for f in schemas.CALLS.fields}
    written = export.export_calls(calls, f"{scratch}/csv", "csv", limit=50)
    back = []
    for name in sorted(os.listdir(f"{scratch}/csv")):
        if name.endswith(".csv"):
            with open(os.path.join(f"{scratch}/csv", name), newline="", encoding="utf-8") as fh:
                reader = csv.reader(fh)
                header = next(reader)
                back.extend(tuple(r) for r in reader)
    assert header == [f.name for f in schemas.CALLS.fields]
    want = [tuple("" if v is None else v for v in r) for r in written.collect()]
    assert back == want
    try:
        export.export_calls(calls, f"{scratch}/x", "xml")
        raise AssertionError("xml must be rejected")
    except ValueError:
        pass


def test_analytics_report_equals_parts(spark, sf001):
    row = jobs.analytics_report(spark, sf001).collect()[0]
    basic = jobs.basic_stats(spark, sf001).collect()[0]
    assert row.total_calls == basic.total_calls and row.unique_participants == basic.unique_participants
    assert [h.host_name for h in row.top_hosts] == [h.host_name for h in jobs.top_hosts(spark, sf001).collect()]
    assert [m.month for m in row.monthly_activity] == [m.month for m in jobs.monthly_activity(spark, sf001).collect()]
    assert tuple(row.duration_distribution) == tuple(jobs.duration_distribution(spark, sf001).collect()[0])


def test_jdbc_and_sql(spark, sf001):
    got = {r.table: r for r in jobs.jdbc_tables(spark, sf001).collect()}
    assert all(r.rows_written == r.rows_read and r.keys_match for r in got.values())
    rows = jobs.sql_query(spark, sf001).collect()
    assert len(rows) == read_table(spark, sf001, "calls").filter("status = 'extracted'").count()


def test_replayed_ingest_batch_changes_nothing(spark, sf001, scratch):
    docs = read_table(spark, sf001, "call_documents")
    tables = [read_table(spark, sf001, name) for name in ("calls", "call_participants", "call_topics")]
    store = ST.CallStore.create(spark, f"{scratch}/s", *tables, NOW)
    ingest.apply_batch(store, docs, 0, "ingest-a", f"{scratch}/ledger", NOW)
    first = store.latest(refresh=True)
    before = store.tables(first)
    ingest.apply_batch(store, docs, 0, "ingest-a", f"{scratch}/ledger", NOW)
    second = store.latest(refresh=True)
    assert second["version"] == first["version"] == 1
    after = store.tables(second)
    for name in before:
        assert before[name].exceptAll(after[name]).count() == 0
    assert spark.read.parquet(f"{scratch}/ledger").count() == docs.count()
