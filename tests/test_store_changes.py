"""What a change to the call store writes, and what is left after stops and mixed changes."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from confab import schemas
from confab.plans import store as st
from confab.streaming import ingest

NOW = "2025-07-01T00:00:00Z"


def _open(spark, folder, tables):
    stored = [spark.read.parquet(f"{tables}/{t}.parquet") for t in ("calls", "call_participants", "call_topics")]
    return st.CallStore.create(spark, folder, *stored, NOW)


def _documents(spark, *bodies):
    """Made-up call documents, each a day newer than the one before."""
    rows = []
    for day, fields in enumerate(bodies, 1):
        body = {"url": "u", "title": "t", "date": "x", "date_formatted": "2025-01-18", "participants": [
            {"speaker_id": "A", "name": "Ana", "is_host": True}], "questions": [], **fields}
        rows.append((f"{fields['id']}-{fields.get('title')}.json", dt.datetime(2025, 1, day), json.dumps(body)))
    return spark.createDataFrame(rows, schemas.CALL_DOCUMENTS)


def _state(store):
    return {name: sorted(map(repr, rows.collect())) for name, rows in store.tables().items()}


def _files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


def test_a_stopped_import_can_be_repeated_at_any_step(spark, sf001, scratch, monkeypatch):
    documents = _documents(spark, {"id": "777", "title": "novo"})
    clean = _open(spark, f"{scratch}/clean", sf001)
    st.import_documents(clean, documents, NOW)
    stopped = _open(spark, f"{scratch}/stopped", sf001)
    before = _state(stopped)
    write = st.CallStore._write

    for failing in ("call_topics", "version"):

        def stop(store, name, *rest, failing=failing):
            if name == failing:
                raise ConnectionError("stopped for the test")
            return write(store, name, *rest)

        def stop_before_the_record(*_):
            raise ConnectionError("stopped for the test")

        with monkeypatch.context() as patched, pytest.raises(ConnectionError):
            patched.setattr(st.CallStore, "_write", stop)
            if failing == "version":
                patched.setattr(st.CallStore, "_write_version", stop_before_the_record)
            st.import_documents(stopped, documents, NOW)
        stopped = st.CallStore(spark, f"{scratch}/stopped")
        assert stopped.latest()["version"] == 0
    assert _state(stopped) == before
    st.import_documents(stopped, documents, NOW)
    assert _state(st.CallStore(spark, f"{scratch}/stopped")) == _state(clean)


def _current_files(version):
    """Every data file that a version names, by table."""
    return {
        name: {f for part in table["parts"] for b in part["buckets"] for f in glob.glob(f"{part['path']}/bucket={b}/*.parquet")}
        for name, table in version["tables"].items()
    }


def test_changes_rewrite_only_the_buckets_of_their_calls(spark, sf001, scratch):
    store = _open(spark, scratch, sf001)
    known = store.table("calls").agg(F.min("id")).first()[0]
    count = store.table("calls").count()
    first, files = _current_files(store.latest()), _files(scratch)
    version = st.import_documents(store, _documents(spark, {"id": str(known), "date_formatted": "2020-02-03"}, {"id": "777"}), NOW)
    assert files.items() <= _files(scratch).items()
    for name, now in _current_files(version).items():
        assert len({os.path.dirname(f).rsplit("=")[-1] for f in now - first[name]}) <= 2, name
        assert len(first[name] & now) > len(first[name]) // 2, name
    moved = store.table("calls").where(F.col("id") == known).collect()
    assert [r.call_date for r in moved] == [dt.date(2020, 2, 3)]
    assert store.table("calls").count() == count + 1

    version = st.remove_calls(store, spark.createDataFrame([(777,), (known,)], "id bigint"), {"op": "test"})
    for name, current in _current_files(version).items():
        ids = spark.read.parquet(*current).select("id" if name == "calls" else "call_id").toDF("id")
        assert ids.where(F.col("id").isin(777, known)).isEmpty(), name
    assert store.table("calls").count() == count - 1
    st.import_documents(store, _documents(spark, {"id": "777"}), NOW)
    assert store.table("call_participants").where("call_id = 777").count() == 1


def test_a_change_of_no_calls_and_a_store_of_none(spark, sf001, scratch):
    store = _open(spark, f"{scratch}/store", sf001)
    rows = _state(store)
    st.remove_calls(store, spark.createDataFrame([], "id bigint"), {"op": "test"})
    assert _state(st.CallStore(spark, f"{scratch}/store")) == rows
    st.remove_calls(store, store.table("calls").select("id"), {"op": "test"})
    assert store.table("calls").isEmpty() and store.table("call_topics").isEmpty()
    st.import_documents(store, _documents(spark, {"id": "777"}), NOW)
    assert store.table("calls").count() == 1


def test_ingest_builds_on_what_other_changes_left(spark, sf001, scratch):
    store = _open(spark, f"{scratch}/store", sf001)

    def arrive(number, **fields):
        ingest.apply_batch(store, _documents(spark, *[{"id": "777"}] * number, {"id": "777", **fields}), number, "stream", f"{scratch}/ledger", NOW)
        return store.table("calls").where("id = 777").collect()

    assert [r.duration_minutes for r in arrive(0, duration="20 mins")] == [20]
    st.import_documents(store, _documents(spark, {"id": "777", "duration": "50 mins", "transcript_text": "oi"}), NOW)
    after = arrive(1, title="depois")
    assert [(r.title, r.duration_minutes, r.transcript_data.transcript_text) for r in after] == [("depois", 50, "oi")]
    version = store.latest()["version"]
    arrive(1, title="repetido")
    assert store.latest()["version"] == version

    st.remove_calls(store, spark.createDataFrame([(777,)], "id bigint"), {"op": "test"})
    arrive(1, title="repetido")
    assert store.table("calls").where("id = 777").count() == 0
    again = arrive(2, title="de novo")
    assert [(r.title, r.duration_minutes, r.transcript_data) for r in again] == [("de novo", None, None)]
