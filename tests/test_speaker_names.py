"""Naming speakers by what they say, and monthly speaking time."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from confab import schemas
from confab.operators import reports, speakers
from confab.plans import sql


def _best_of_all(gains):
    """Every assignment tried: the greatest total, then the earliest columns row by row."""
    columns = len(gains[0])
    best = None
    for chosen in itertools.product([*range(columns), columns], repeat=len(gains)):
        used = [j for j in chosen if j < columns]
        if len(set(used)) == len(used) and all(gains[i][j] > 0 for i, j in enumerate(chosen) if j < columns):
            key = (-sum(gains[i][j] for i, j in enumerate(chosen) if j < columns), chosen)
            best = min(best, key) if best else key
    return [None if j == columns else j for j in best[1]]


def test_assignment_matches_all_possible_ones():
    chance = random.Random(4)
    for _ in range(150):
        rows, columns = chance.randrange(1, 5), chance.randrange(1, 5)
        gains = [[chance.randrange(4) for _ in range(columns)] for _ in range(rows)]
        assert speakers.best_assignment(gains) == _best_of_all(gains), gains
    assert speakers.best_assignment([]) == [] and speakers.best_assignment([[], []]) == [None, None]


def test_names_follow_the_words_and_not_the_order(spark):
    """Made-up call whose page starts later than the recording."""
    folder = "downloads/2025-01-18 - 101"
    said = [("A", "Bom dia"), ("B", "O preço SUBIU, subiu muito"), ("A", "A entrega atrasou"), ("C", "zzz"), (None, "preço")]
    utterances = [(s, "0", i * 10, i * 10 + 5, text, 0.9) for i, (s, text) in enumerate(said)]
    transcripts = spark.createDataFrame([(f"{folder}/t_speakers.json", dt.datetime(2025, 1, 18), 1, utterances)], schemas.TRANSCRIPTS)
    cue = '<page-call-detail-transcript-quote data-cue-id="1"><cite>{}</cite><p>{}</p></page-call-detail-transcript-quote>'
    html = cue.format("Bia", "o preço subiu subiu") + cue.format("Ana", "a entrega atrasou") + cue.format("Rui", "nada")
    pages = spark.createDataFrame([(f"{folder}/t.html", dt.datetime(2025, 1, 18), html)], schemas.CALL_PAGES)
    found = speakers.name_speakers_by_text(transcripts, pages).collect()
    assert sorted(tuple(r) for r in found) == [(101, "A", "Ana", 3), (101, "B", "Bia", 4), (101, "C", "Speaker C", 0)]
    assert speakers.map_speakers(transcripts, pages).where("speaker = 'A'").first().name == "Bia"


def test_monthly_minutes_add_up(spark, sf001):
    tables = [spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("transcripts", "call_pages")]
    found = speakers.monthly_talk_time(*tables).collect()
    total = speakers.named_talk_time(*tables).agg(F.sum("total_ms")).first()[0]
    assert abs(sum(r.minutes for r in found) - total / 60000) < 1e-6
    assert len({(r.month, r.name) for r in found}) == len(found) and all(r.month is None or r.month.day == 1 for r in found)


def test_summary_function_and_months_equal_the_summary(spark, odd):
    tables = {name: spark.read.parquet(f"{odd}/{name}.parquet") for name in ("calls", "call_participants", "call_topics")}
    sql.register_store_views(spark, tables)
    sql.register_summary_function(spark)
    months = {r.month: tuple(r)[1:] for r in reports.monthly_call_summaries(*tables.values()).collect()}
    assert len(months) > 3
    for first, row in sorted(months.items())[:4]:
        last = (first + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
        expected = tuple(reports.calls_summary(*tables.values(), first, last).first())
        assert row == expected
        assert tuple(spark.sql(f"SELECT * FROM calls_summary(DATE'{first}', DATE'{last}')").first()) == expected
    assert tuple(spark.sql("SELECT * FROM calls_summary(NULL, NULL)").first()) == tuple(reports.calls_summary(*tables.values()).first())
    assert spark.sql("SELECT * FROM calls_summary(DATE'1900-01-01', DATE'1900-01-31')").collect() == []
