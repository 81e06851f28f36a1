"""Search semantics, manifest and ledger operators, and the collaboration graph."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from confab import jobs, schemas
from confab.operators import manifest as M
from confab.operators import network as N
from confab.operators import search as S
from confab.sources.tables import read_table
from tests.helpers import duck


def _calls(spark, rows):
    """Made-up calls (id, title, host, purpose, transcript, date) for search tests."""
    data = []
    for cid, title, host, purpose, text, day in rows:
        d = {f.name: None for f in schemas.CALLS.fields}
        d.update(id=cid, title=title, host_name=host, call_date=day, status="extracted",
                 summary_data={"purpose": purpose, "key_takeaways": [], "topics": [], "next_steps": []},
                 transcript_data={"transcript_text": text})
        data.append(d)
    return spark.createDataFrame(data, schemas.CALLS)


def test_search_semantics(spark):
    d = dt.date(2025, 1, 1)
    calls = _calls(spark, [
        (1, "Proposta comercial", "Ana", "plano de negócio", "falamos da proposta", d),
        (2, "Reunião", "Rui", None, "o plano de negócio ficou para depois", dt.date(2025, 2, 1)),
        (3, "Propostas novas", None, "cliente novo", "integração com o cliente", d),
        (4, "Suporte", "Ana", "cancelamento", "o cliente pediu cancelamento", d),
    ])
    idx = S.build_search_index(calls).cache()

    def ids(q):
        return {r.call_id for r in S.match_calls(calls, idx, q).collect()}

    assert ids("proposta") == {1, 3}
    assert ids("proposta cliente") == {3}
    assert ids('"plano de negócio"') == {1, 2}
    assert ids('"negócio plano"') == set()
    assert ids("cancelamento or integração") == {3, 4}
    assert ids("cliente -cancelamento") == {3}
    assert ids("-cliente") == {1, 2}
    assert ids("de que") == set()
    ranked = S.search_calls(calls, idx, "proposta").collect()
    assert [r.id for r in ranked] == [1, 3]
    assert ranked[0].rank == 1.1


def test_index_numbers_positions_before_stop_words(spark):
    calls = _calls(spark, [(1, "plano de negócio", None, None, None, dt.date(2025, 1, 1))])
    rows = sorted((r.pos, r.term) for r in S.build_search_index(calls).filter(F.col("field") == "A").collect())
    assert [p for p, _ in rows] == [0, 2]


def test_normalize_manifest_and_keys(spark, sf001):
    rows = [("342446955", "u", "Title - Video", "Jul 1, 2025", None, None),
            ("1", "u", "a/b:c?", "July 1, 2025", "", None),
            ("2", "u", "t", "2025-7-1", "2024-12-31", None)]
    m = spark.createDataFrame(rows, schemas.MANIFEST)
    got = {r.id: r.date_formatted for r in M.normalize_manifest(m, "2025-07-01").collect()}
    assert got == {"342446955": "2025-07-01", "1": "2025-07-01", "2": "2024-12-31"}
    keys = {(r.id, r.kind): r for r in M.artifact_keys(m, "2025-07-01").collect()}
    k = keys[("342446955", "html")]
    assert k.folder == "2025-07-01 - 342446955" and k.stem == "Title - Video - 2025-07-01 - 342446955"
    assert keys[("342446955", "final")].path == "downloads/Title - Video - 2025-07-01 - 342446955_final.json"
    assert keys[("1", "mp3")].stem.startswith("a_b_c_ - ")
    assert len(keys) == 33


def test_pending_and_progress(spark):
    m = spark.createDataFrame([("1", "u", "a", None, None, None), ("2", "u", "b", None, None, None),
                               ("3", "u", "c", None, None, None), ("3", "u", "c", None, None, None)], schemas.MANIFEST)
    ts = dt.datetime(2025, 1, 1)
    ledger = spark.createDataFrame([("1", "processed", "a", None, ts), ("2", "failed", "b", "x", ts),
                                    ("2", "failed", "b", "y", ts + dt.timedelta(1))], schemas.RUN_LEDGER)
    assert {(r.id, r.failed_attempts) for r in M.pending_calls(m, ledger).collect()} == {("2", 2), ("3", 0)}
    p = M.batch_progress(m, ledger).collect()[0]
    assert (p.total, p.processed, p.failed_attempts, p.remaining) == (3, 1, 2, 2)
    assert [f.error for f in p.failures] == ["x", "y"]


def test_storage_labels(spark):
    files = spark.createDataFrame([("downloads/a/x", 0, None), ("downloads/a/y", 1536, None), ("downloads/z", 5 * 1024**4, None)],
                                  schemas.ARTIFACT_FILES)
    got = {(r.level, r.folder): (r.files, r.bytes, r.label) for r in M.storage_usage(files).collect()}
    assert got[("folder", "downloads/a")] == (2, 1536, "1.5 KB")
    assert got[("folder", "downloads")][2] == "5.0 TB"
    assert got[("total", None)][0] == 3


def test_collaboration_network_matches_sql(spark, sf001):
    got = sorted(tuple(r) for r in jobs.collaboration_network(spark, sf001).collect())
    want = duck(sf001).execute("""
        WITH cn AS (SELECT DISTINCT p.call_id, p.name FROM call_participants p JOIN calls c ON c.id = p.call_id
                    WHERE c.status = 'extracted' AND p.name IS NOT NULL)
        SELECT a.name, b.name, count(*) FROM cn a JOIN cn b ON a.call_id = b.call_id AND a.name < b.name
        GROUP BY 1, 2""").fetchall()
    assert got == sorted(want)


def test_components_match_union_find(spark, sf001):
    got = {r.name: (r.group_name, r.group_size) for r in jobs.collaboration_groups(spark, sf001).collect()}
    rows = duck(sf001).execute("""
        SELECT DISTINCT p.call_id, p.name FROM call_participants p JOIN calls c ON c.id = p.call_id
        WHERE c.status = 'extracted' AND p.name IS NOT NULL""").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_call = {}
    for cid, name in rows:
        by_call.setdefault(cid, []).append(name)
        find(name)
    for names in by_call.values():
        for n in names[1:]:
            a, b = find(names[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    assert got == want


def test_components_of_a_chain(spark):
    """A long path graph needs several rounds; every node must end in one component."""
    names = [f"n{i:03d}" for i in range(40)]
    calls = spark.createDataFrame([{**{f.name: None for f in schemas.CALLS.fields}, "id": i, "status": "extracted"}
                                   for i in range(39)], schemas.CALLS)
    parts = spark.createDataFrame([(i, "A", names[i], False, None) for i in range(39)]
                                  + [(i, "B", names[i + 1], False, None) for i in range(39)], schemas.CALL_PARTICIPANTS)
    got = {(r.group_name, r.group_size) for r in N.collaboration_groups(calls, parts).collect()}
    assert got == {("n000", 40)}


def test_ready_calls_and_batch(spark, sf001, scratch):
    from confab.plans import batch

    ready = {r.call_id for r in jobs.ready_calls(spark, sf001).collect()}
    base = read_table(spark, sf001, "run_ledger")
    args = (read_table(spark, sf001, "call_manifest"), base, read_table(spark, sf001, "call_pages"),
            read_table(spark, sf001, "transcripts"), scratch, "2025-07-01T00:00:00Z")
    first = {(r.id, r.outcome) for r in batch.process_manifest_batch(spark, *args).collect()}
    pending = {r.id for r in jobs.pending_calls(spark, sf001).collect()}
    assert {i for i, _ in first} == pending
    assert {i for i, o in first if o == "processed"} == {i for i in pending if int(i) in ready}
    second = {(r.id, r.outcome) for r in batch.process_manifest_batch(spark, *args).collect()}
    assert second == {(i, o) for i, o in first if o == "failed"}
    ledger = batch.ledger_state(spark, base, f"{scratch}/ledger")
    assert ledger.count() == base.count() + len(first) + len(second)
    assert ledger.filter((F.col("outcome") == "failed") & F.col("error").isNull()).count() == base.filter(
        (F.col("outcome") == "failed") & F.col("error").isNull()).count()
