"""Loading all pending calls, and comparing rebuilt documents with the current ones."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from confab.operators import documents, manifest, pages
from confab.plans import batch, load, unify
from confab.plans import store as st
from confab.functions.paths import call_id_from_path

NOW = "2025-07-01T00:00:00Z"


def _tables(spark, folder, *names):
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in names]


def test_pending_calls_are_loaded_once(spark, odd, scratch):
    inputs = _tables(spark, odd, "call_manifest", "run_ledger", "call_pages", "transcripts")
    listed, ledger, call_pages, transcripts = inputs
    store = st.CallStore.create(spark, f"{scratch}/store", *_tables(spark, odd, "calls", "call_participants", "call_topics"), NOW, derive=False)
    before = store.table("calls").count()
    found = {r.id: (r.outcome, r.reason) for r in load.load_pending_calls(store, *inputs, f"{scratch}/runs", NOW).collect()}

    of_path = lambda rows: {r[0] for r in rows.select(call_id_from_path(F.col("path"))).collect()}
    readable, heard = of_path(pages.extract_call_metadata(call_pages)), of_path(transcripts)
    dated = {r.call_id: r.date_formatted for r in unify.unify_calls(listed, call_pages, transcripts).collect()}
    for i in (r.id for r in manifest.pending_calls(listed, ledger).collect()):
        call = int(i) if i.isdigit() else None
        expected = ("not_ready", "no_page") if call not in readable else ("not_ready", "no_transcript") if call not in heard else None
        assert found[i] == (expected or (("loaded", None) if dated[call] else ("rejected", "bad_date"))), i
    loaded = {i for i, (outcome, _) in found.items() if outcome == "loaded"}
    assert loaded and len(found) == manifest.pending_calls(listed, ledger).count()
    stored = store.table("calls")
    assert stored.where(F.col("updated_at") == F.to_timestamp(F.lit(NOW))).count() == spark.read.parquet(f"{scratch}/runs/documents").count() == len({int(i) for i in loaded})
    assert store.table("search_index").count() > 0 and stored.count() >= before
    after = batch.ledger_state(spark, ledger, f"{scratch}/runs/ledger")
    assert after.count() == ledger.count() + len(found)
    assert after.where("outcome = 'failed' and coalesce(error, '') = ''").count() == ledger.where("outcome = 'failed' and coalesce(error, '') = ''").count()

    again = {r.id: (r.outcome, r.reason) for r in load.load_pending_calls(store, *inputs, f"{scratch}/runs", NOW).collect()}
    assert again == {i: x for i, x in found.items() if i not in loaded}
    assert store.table("calls").exceptAll(stored).isEmpty() and stored.exceptAll(store.table("calls")).isEmpty()


def test_rebuilt_documents_name_the_fields_that_differ(spark, sf001, scratch):
    inputs = _tables(spark, sf001, "call_manifest", "call_pages", "transcripts")
    some = [r for r in unify.unify_calls(*inputs).orderBy("call_id").collect() if r.date_formatted and len(r.participants) > 1][:4]
    bodies = [{k: v for k, v in r.asDict(recursive=True).items() if k in unify.DOCUMENT_COLUMNS} for r in some]
    bodies[0]["participants"].reverse()  # made-up changes of the current documents
    bodies[1] |= {"title": bodies[1]["title"] + " ", "questions": [{"speaker_id": "A", "question": "new?"}]}
    del bodies[2]["transcript_text"], bodies[2]["participants"]
    old = {**bodies[3], "url": "old"}
    rows = [(f"{i}.json", i, json.dumps(body)) for i, body in enumerate([old, *bodies])]
    current = spark.createDataFrame(rows, "path string, n int, body string").select("path", F.timestamp_seconds("n").alias("written_at"), "body")
    found = {r.id: r.changed for r in load.rebuild_documents(*inputs, current, scratch, NOW).collect()}
    assert found == {int(bodies[1]["id"]): ["title", "questions"], int(bodies[2]["id"]): ["participants", "transcript_text"]}
    assert documents.latest_call_documents(documents.store_rows(current)[0]).count() == 4
