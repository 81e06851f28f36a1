"""Document gate, preparation and the versioned store (import, upsert, purge, delete)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from confab import schemas
from confab.operators import documents as D
from confab.plans import store as ST
from confab.sources.documents import parse_documents, read_call_documents
from confab.sources.tables import read_table

NOW = "2025-07-01T00:00:00Z"


def _doc(**fields) -> str:
    """A made-up call document; keys given as None are written as JSON null, "absent" ones are left out."""
    base = {
        "id": "100", "url": "https://calls.example/calls/100", "title": "Plano", "date": "Jan 18, 2025",
        "date_formatted": "2025-01-18", "duration": "15 mins", "host_name": "Ana Lima",
        "company_domain": "x.example", "participants": [{"speaker_id": "A", "name": "Ana Lima", "is_host": True}],
        "summary": {"purpose": "p", "key_takeaways": ["k"], "topics": [{"title": "T", "points": ["a", "b"]}],
                    "next_steps": ["n"]},
        "questions": [{"speaker_id": "A", "question": "Como?"}], "transcript_text": "Speaker A: oi",
        "extracted_at": "2025-01-18T10:00:00Z", "status": "extracted",
    }
    for k, v in fields.items():
        if v == "absent":
            base.pop(k, None)
        else:
            base[k] = v
    return json.dumps(base, ensure_ascii=False)


def _docs(spark, items):
    rows = [(p, dt.datetime(2025, 1, 1) + dt.timedelta(hours=i), body) for i, (p, body) in enumerate(items)]
    return spark.createDataFrame(rows, schemas.CALL_DOCUMENTS)


def test_gate_reasons_in_order(spark):
    docs = _docs(spark, [
        ("a", _doc()),
        ("b", '{"id": "1", "url": '),
        ("c", _doc(id="abc")),
        ("d", _doc(id=1.5)),
        ("e", _doc(url="absent")),
        ("f", _doc(title=None)),
        ("g", _doc(date_formatted="")),
        ("h", _doc(participants=None)),
        ("i", _doc(summary={"purpose": None, "key_takeaways": [None], "topics": [], "next_steps": []})),
        ("j", _doc(participants=[{"speaker_id": "A", "name": "x"}, {"speaker_id": "A", "name": "y"}])),
        ("k", _doc(id=999999, date="absent", participants="absent", summary="absent", questions="absent")),
        ("l", _doc(id="99999999999999999999")),
        ("m", "[1, 2]"),
    ])
    got = {r.path: r.reason for r in D.enforce_constraints(parse_documents(docs)).collect()}
    assert got == {
        "a": None, "b": "corrupt", "c": "bad_id", "d": "bad_id", "e": "null_url", "f": "null_title",
        "g": "bad_date", "h": "null_list", "i": "null_child_text", "j": "duplicate_speaker", "k": None,
        "l": "bad_id", "m": "corrupt",
    }


def test_parse_keeps_raw_keys_and_defaults(spark):
    docs = _docs(spark, [("k", _doc(id=999999, participants="absent", status="absent", summary="absent", extra=1))])
    row = read_call_documents(docs).collect()[0]
    assert row.id == "999999" and row.participants == [] and row.questions is not None
    assert row.status == "extracted" and row.summary is None and "extra" in row.keys
    assert row.keys == sorted(row.keys) and not row.corrupt


def test_validation_warns_without_dropping(spark):
    docs = _docs(spark, [("a", _doc()), ("b", _doc(date="absent", duration=None, date_formatted="")), ("c", "{")])
    got = {r.path: r.warnings for r in D.validate_calls(parse_documents(docs)).collect()}
    assert got == {"a": [], "b": ["missing_date", "missing_duration", "bad_date"]}


def test_prepare_counts_and_minutes(spark):
    docs = _docs(spark, [("a", _doc(duration="1h 30m", summary="absent", transcript_text="absent"))])
    row = D.prepare_calls(D.accepted_documents(parse_documents(docs))).collect()[0]
    assert (row.id, row.duration_minutes, row.topics_count, row.participant_count, row.questions_count) == (100, 60, 0, 1, 1)
    assert row.transcript_data is None and row.call_date == dt.date(2025, 1, 18)
    assert row.extracted_at == dt.datetime(2025, 1, 18, 10, 0) or row.extracted_at.hour == 10


def test_winner_is_newest_then_greatest_path(spark):
    rows = [
        ("p1", dt.datetime(2025, 1, 1), _doc(title="old")),
        ("p2", dt.datetime(2025, 1, 2), _doc(title="new")),
        ("p3", dt.datetime(2025, 1, 2), _doc(title="tie-greater")),
        ("p3", dt.datetime(2025, 1, 2), _doc(title="tie-greater")),
    ]
    docs = spark.createDataFrame(rows, schemas.CALL_DOCUMENTS)
    prepared, winners = D.store_rows(docs)
    latest = D.latest_call_documents(prepared).collect()[0]
    assert (latest.path, latest.title, latest.versions) == ("p3", "tie-greater", 4)
    assert D.explode_topics(winners).collect()[0].points == ["a", "b"]


def _store(spark, scratch, sf001):
    tables = [read_table(spark, sf001, name) for name in ("calls", "call_participants", "call_topics")]
    return ST.CallStore.create(spark, f"{scratch}/store", *tables, NOW)


def test_import_is_idempotent_and_keeps_absent_fields(spark, scratch, sf001):
    store = _store(spark, scratch, sf001)
    calls0 = store.table("calls")
    target = calls0.filter(F.col("duration_minutes").isNotNull() & F.col("transcript_data").isNotNull()).first()
    docs = _docs(spark, [
        ("re", _doc(id=str(target.id), duration="absent", transcript_text="absent", participants="absent")),
        ("new", _doc(id="777")),
    ])
    ST.import_documents(store, docs, NOW)
    t1 = store.tables()
    row = t1["calls"].filter(F.col("id") == target.id).first()
    assert row.duration_minutes == target.duration_minutes and row.duration_raw is None
    assert row.transcript_data == target.transcript_data and row.uuid == target.uuid
    assert row.created_at == target.created_at and row.participant_count == 0
    assert t1["call_participants"].filter(F.col("call_id") == target.id).count() == 0
    new = t1["calls"].filter(F.col("id") == 777).first()
    assert new.uuid and new.created_at == new.updated_at
    assert t1["calls"].count() == calls0.count() + 1
    ST.import_documents(store, docs, NOW)
    t2 = store.tables()
    for name in ST.TABLES:
        assert t1[name].exceptAll(t2[name]).count() == 0 and t2[name].exceptAll(t1[name]).count() == 0
    assert t2["search_index"].filter(F.col("call_id") == 777).count() > 0


def test_purge_keeps_boundary_and_cascades(spark, scratch, sf001):
    store = _store(spark, scratch, sf001)
    before = store.tables()
    _, removed = ST.purge_old_calls(store, "2025-07-01", 365)
    ids = {r.id for r in removed.collect()}
    after = store.tables()
    cutoff = dt.date(2024, 7, 1)
    assert all(r.call_date < cutoff for r in before["calls"].filter(F.col("id").isin(list(ids))).collect())
    assert after["calls"].filter(F.col("call_date") < F.lit(cutoff)).count() == 0
    assert after["calls"].count() == before["calls"].count() - len(ids)
    for name in schemas.CHILD_TABLES + ["search_index"]:
        assert after[name].filter(F.col("call_id").isin(list(ids))).count() == 0
        kept = before[name].filter(~F.col("call_id").isin(list(ids)))
        assert kept.exceptAll(after[name]).count() == 0


def test_delete_test_calls(spark, scratch, sf001):
    store = _store(spark, scratch, sf001)
    _, ids = ST.delete_test_calls(store)
    gone = [r.id for r in ids.collect()]
    assert gone
    t = store.tables()
    assert t["calls"].filter(F.col("status") == "test").count() == 0
    for name in schemas.CHILD_TABLES + ["search_index"]:
        assert t[name].filter(F.col("call_id").isin(gone)).count() == 0


def test_import_summary_counts(spark, sf001):
    from confab import jobs

    summary = jobs.import_call_documents(spark, sf001).collect()[0]
    outcomes = jobs.bulk_import(spark, sf001).collect()
    assert summary.total == len(outcomes)
    assert summary.failed == sum(o.outcome == "failed" for o in outcomes)
    assert len(summary.errors) == min(10, summary.failed)
    assert summary.errors == sorted(summary.errors)
