"""Repairs of a store: missing child rows and calls that never arrived."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from confab import schemas
from confab.plans import repair
from confab.plans import store as st

NOW = "2025-07-01T00:00:00Z"


def _store(spark, folder, calls, participants=(), topics=()):
    stored = [spark.createDataFrame(list(rows), schemas.STORE_TABLES[n]) for n, rows in (("call_participants", participants), ("call_topics", topics))]
    return st.CallStore.create(spark, folder, calls, *stored, NOW, derive=False)


def _calls(spark, **documents):
    """Made-up calls that have an id and a stored document only."""
    rows = spark.createDataFrame([(int(i[1:]), raw) for i, raw in documents.items()], "id long, raw_data string")
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.CALLS.fields])


def test_lacking_child_rows_are_added_once(spark, scratch):
    document = {
        "participants": [{"speaker_id": "A", "name": "Ana"}, {"speaker_id": "A", "name": "Eva"}, {"name": "Rui"}, {"speaker_id": "B", "name": " Bo ", "is_host": True}, {"speaker_id": "C"}],
        "summary": {"topics": [{"title": "um"}, {"title": "dois", "points": ["x"]}, {"points": []}], "key_takeaways": ["k0", None, "k2"], "next_steps": None},
        "questions": [{"speaker_id": None, "question": "q?"}],
    }
    calls = _calls(spark, c1=json.dumps(document), c2="[1]", c3=None, c4="{}", c5='{"participants": [')
    now = dt.datetime(2025, 1, 1)
    store = _store(spark, f"{scratch}/s", calls, [(1, "A", "Old name", True, now)], [(1, "other title", [], 1, now)])
    added = repair.backfill_child_rows(store, f"{scratch}/q1", f"{scratch}/a1", NOW).collect()
    assert sorted(tuple(r) for r in added) == sorted([
        ("call_participants", 1, 3, " Bo ", "B", True, None),
        ("call_topics", 1, 0, "um", None, None, []),
        ("call_takeaways", 1, 0, "k0", None, None, None),
        ("call_takeaways", 1, 2, "k2", None, None, None),
        ("call_questions", 1, 0, "q?", None, None, None),
    ])
    reasons = sorted((r.call_id, r.child_table or "", r.position or 0, r.reason) for r in spark.read.parquet(f"{scratch}/q1").collect())
    assert reasons == [
        (1, "call_participants", 1, "repeated_speaker"), (1, "call_participants", 2, "no_speaker"), (1, "call_participants", 4, "null_text"),
        (1, "call_takeaways", 1, "null_text"), (1, "call_topics", 2, "null_text"),
        (2, "", 0, "not_an_object"), (3, "", 0, "not_an_object"), (5, "", 0, "not_an_object"),
    ]
    assert {r.name for r in store.table("call_participants").collect()} == {"Old name", " Bo "}
    assert {(r.title, r.topic_order) for r in store.table("call_topics").collect()} == {("other title", 1), ("um", 0)}
    again = repair.backfill_child_rows(store, f"{scratch}/q2", f"{scratch}/a2", NOW)
    assert again.count() == 0 and store.table("call_takeaways").count() == 2


def test_lost_calls_are_imported_or_made_pending_again(spark, scratch):
    store = _store(spark, f"{scratch}/s", _calls(spark, c1="{}"))
    t = [dt.datetime(2025, 1, day) for day in range(1, 9)]
    ledger = spark.createDataFrame(
        [("1", "processed", None, None, t[0]), (" 2 ", "processed", None, None, t[1]), ("2", "processed", None, None, t[2]), ("3", "failed", None, "e", t[3]),
         ("3", "processed", None, None, t[4]), ("4", "failed", None, "e", t[5]), ("x", "processed", None, None, t[6])],
        schemas.RUN_LEDGER,
    )
    body = {"id": 2, "url": "u", "title": "old", "date_formatted": "2025-01-18", "participants": [{"speaker_id": "A", "name": "Ana"}]}
    documents = spark.createDataFrame(
        [("a.json", t[0], json.dumps(body)), ("b.json", t[1], json.dumps({**body, "title": "new"})), ("c.json", t[0], json.dumps({"id": 3, "url": "u"})), ("d.json", t[0], json.dumps({**body, "id": 9}))],
        schemas.CALL_DOCUMENTS,
    )
    lost = repair.recover_lost_calls(store, ledger, documents, f"{scratch}/r1", NOW)
    assert sorted(tuple(r) for r in lost.collect()) == [("2", t[2], "b.json", "import"), ("3", t[4], None, "reprocess"), ("x", t[6], None, "reprocess")]
    assert {(r.id, r.title) for r in store.table("calls").collect()} == {(1, None), (2, "new")}
    assert store.table("call_participants").count() == 1
    left = spark.read.parquet(f"{scratch}/r1/ledger")
    assert sorted((r.id, r.outcome) for r in left.collect()) == [(" 2 ", "processed"), ("1", "processed"), ("2", "processed"), ("3", "failed"), ("4", "failed")]
    assert repair.recover_lost_calls(store, left, documents, f"{scratch}/r2", NOW).count() == 0
