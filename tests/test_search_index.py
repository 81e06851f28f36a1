"""The stored search index: what it reads, and the order of its results."""

from __future__ import annotations

import datetime as dt

import pytest

from confab import schemas
from confab.operators import search
from confab.plans.search_index import write_index
from confab.sources.tables import read_table
from tests.test_plans import plan
from tests.test_search_manifest_network import _calls

DAY = dt.date(2025, 1, 1)
QUERIES = ["proposta", 'proposta or "cliente novo" -cancelamento', "-proposta", '"próximos passos"', "de que", "", "unheard"]


def test_rare_words_and_short_fields_rank_higher(spark, scratch):
    calls = _calls(spark, [
        (1, "Proposta", None, None, "orçamento", DAY),
        (2, "Orçamento", None, None, "proposta", DAY),
        *((i, "Reunião sobre a proposta", None, None, None, DAY) for i in range(3, 9)),
        (10, None, None, None, "contrato " + "palavra " * 200, DAY),
        (11, None, None, None, "contrato assinado", DAY),
        (12, None, None, None, "contrato assinado", dt.date(2025, 2, 1)),
    ])
    index = write_index(calls, f"{scratch}/index", shards=4)
    rarity = index.rarity(search.analysed_query_terms(spark, "orçamento proposta"))
    assert sorted(rarity.values())[0] < sorted(rarity.values())[1]
    found = [r.id for r in index.search(calls, "orçamento or proposta").collect()]
    assert found[:2] == [2, 1], "the rare word in the title outranks the common one"
    assert set(found) == set(range(1, 9))
    assert [r.id for r in index.search(calls, "contrato").collect()] == [12, 11, 10], "short texts first, then the newest"
    assert [r.id for r in index.search(calls, "contrato", limit=1).collect()] == [12]


def test_stored_index_finds_what_a_search_of_the_texts_finds(spark, sf001, scratch):
    calls = read_table(spark, sf001, "calls")
    index = write_index(calls, f"{scratch}/index")
    for query in QUERIES:
        expected = {r.call_id for r in search.match_calls(calls, search.query_index(calls, query), query).collect()}
        assert {r.id for r in index.search(calls, query, limit=10**6).collect()} == expected, query


def test_a_search_reads_its_terms_and_no_transcript(spark, sf001, scratch):
    calls = read_table(spark, sf001, "calls")
    text = plan(write_index(calls, f"{scratch}/index").search(calls, "proposta"))
    assert "transcript" not in text and "raw_data" not in text
    assert "PartitionFilters: [isnotnull(shard" in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("query", ["proposta", "-proposta"])
def test_index_of_no_calls(spark, scratch, query):
    calls = spark.createDataFrame([], schemas.CALLS)
    assert write_index(calls, f"{scratch}/index").search(calls, query).collect() == []
