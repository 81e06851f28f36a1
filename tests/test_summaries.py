"""Call summaries on made-up conversations."""

from __future__ import annotations

import datetime as dt

from confab import schemas
from confab.operators import summaries
from confab.plans.unify import unify_calls

# Made-up conversations: one about a price and then a training, one about a delivery.
PRICE = ["O preço da licença subiu bastante.", "A licença anual tem preço fixo.", "Um desconto na licença baixa o preço."] * 4
TRAINING = ["O treinamento da equipe começa em maio.", "A equipe pede treinamento presencial.", "Cada turma do treinamento recebe a equipe inteira."] * 4
DELIVERY = ["A entrega do servidor atrasou.", "O servidor chega com a entrega de junho."] * 3


def _transcripts(spark, **calls):
    rows = []
    for name, lines in calls.items():
        utterances = [(("A", "B")[i % 2], "0", i * 1000, i * 1000 + 900, text, 0.9) for i, text in enumerate(lines)]
        rows.append((f"downloads/2025-01-18 - {name[1:]}/t_speakers.json", dt.datetime(2025, 1, 18), 1, utterances))
    return spark.createDataFrame(rows, schemas.TRANSCRIPTS)


def _pages(spark):
    cue = '<page-call-detail-transcript-quote data-cue-id="{}"><cite>{}</cite><p>oi</p></page-call-detail-transcript-quote>'
    html = cue.format(1, "Ana") + cue.format(2, "Rui")
    return spark.createDataFrame([("downloads/2025-01-18 - 101/t.html", dt.datetime(2025, 1, 18), html)], schemas.CALL_PAGES)


def test_calls_get_summaries_of_their_own(spark):
    step = "Vou enviar a proposta da licença amanhã."
    table = _transcripts(spark, c101=[*PRICE, step, *TRAINING], c102=DELIVERY, c103=[], c104=["", None, "...", "de que"])
    found = {r.call_id: r.summary for r in summaries.summarize_calls(table, _pages(spark)).collect()}
    assert set(found) == {101, 102}
    first, second = found[101], found[102]
    assert "licença" in first.purpose and second.purpose in DELIVERY
    assert set(first.key_takeaways) <= {*PRICE, *TRAINING, step} and 1 < len(first.key_takeaways) <= summaries.TAKEAWAYS
    assert len(first.topics) == 2 and len(second.topics) == 1
    assert set(first.topics[1].points) <= set(TRAINING) and "treinamento" in first.topics[1].title.lower()
    assert first.next_steps == [f"Ana: {step}"] and second.next_steps == []


def test_documents_take_the_summaries(spark, sf001):
    tables = [spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("call_manifest", "call_pages", "transcripts")]
    found = summaries.summarize_calls(tables[2], tables[1])
    documents = unify_calls(*tables, summaries=found).select("call_id", "title", "summary").collect()
    expected = {r.call_id: r.summary for r in found.collect()}
    assert sum(d.call_id in expected for d in documents) > len(documents) // 2
    for d in documents:
        assert d.summary == expected[d.call_id] if d.call_id in expected else d.summary.purpose == d.title
    purposes = [d.summary.purpose for d in documents]
    assert len(set(purposes)) > 0.9 * len(purposes)


def test_ranking_and_topics_of_short_texts():
    assert summaries.topic_starts([["a"]]) == [0]
    rank = summaries.rank_sentences([["preço", "licença"], ["licença", "preço", "anual"], ["outro"]])
    assert rank[2] < rank[0] and abs(rank.sum() - 1) < 0.2
