"""Exact, near, line and passage deduplication on small made-up documents."""

from __future__ import annotations

import hashlib
import os
import random
import sys
import tracemalloc

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))
from made_up import ODD, documents, words

from confab.llm import exact, line_dedup, near_duplicates, repeated_passages
from confab.llm import words as text_words


def test_exact_groups_keep_the_largest_id(spark):
    found = {r.doc_id: r for r in exact.exact_groups(documents(spark, {**ODD, 8: "SAME text", 9: "É", 10: "same  text"})).collect()}
    assert len(found) == 10
    assert {i for i, r in found.items() if r.keep_id == 8} == {6, 7, 8} and found[6].group_size == 3
    assert found[1].keep_id == found[2].keep_id == 2 and found[3].kept
    assert found[4].text_sha256 != found[9].text_sha256, "only A-Z are folded"


def test_exact_duplicates_match_reference_sql(spark, sf001):
    tables = duckdb.connect()
    tables.sql(f"create view documents as select * from '{sf001}/documents.parquet'")
    expected = sorted(tables.sql(exact.EXACT_DUPLICATES_SQL).fetchall())
    assert sorted(tuple(r) for r in exact.exact_duplicates(spark, sf001).collect()) == expected


def _groups(texts: dict[int, str | None], width: int) -> dict[int, int]:
    """Every pair of documents compared, without sketches."""
    sets, label = {}, {i: i for i in texts}
    for i, text in texts.items():
        found = (text or "").encode().lower().split()
        sets[i] = {tuple(found[k : k + width]) for k in range(max(1, len(found) - width + 1))} if found else set()
    for _ in texts:
        for i in texts:
            for j in texts:
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    label[i] = label[j] = min(label[i], label[j])
    return label


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    chance = random.Random(3)
    base = words(0, 60).split()
    texts = dict(ODD)
    for i in range(10, 60):  # made-up copies with more and more changed words
        copy = list(base)
        for _ in range(chance.randrange(5)):
            copy[chance.randrange(60)] = f"new{chance.randrange(9)}"
        texts[i] = " ".join(copy)
    texts |= {70: "one two", 71: "one two", 72: "ONE two", 73: words(100, 160), 74: words(100, 158)}
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 12)
    found = near_duplicates.near_duplicate_groups(documents(spark, texts), shingle_words=4).collect()
    assert {r.doc_id: r.component_id for r in found} == _groups(texts, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_duplicates_of_no_documents(spark):
    assert near_duplicates.near_duplicate_groups(documents(spark, {}).limit(0)).collect() == []


def test_repeated_passages_match_all_windows(spark):
    passage = words(0, 55)
    texts = {
        **ODD,
        10: f"a {passage} b",
        11: f"c {passage} d {passage} e",  # twice in one document
        12: words(1, 50),  # one word too short
        13: f"{words(20, 55)} {words(0, 40)}",
        14: f"{words(3, 54)} tail",
        15: passage.upper(),
        16: "again " * 120,
        17: "again " * 60,
    }
    seen: dict[tuple, int] = {}
    found = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(documents(spark, texts)).collect()}
    for i in sorted(texts):
        own = (texts[i] or "").encode().split()
        lost = {k + n for k in range(len(own) - 49) if seen.setdefault(tuple(own[k : k + 50]), i) < i for n in range(50)}
        assert found[i].text == b" ".join(w for k, w in enumerate(own) if k not in lost).decode(), i
        assert (found[i].n_words, found[i].n_removed) == (len(own), len(lost))
    assert hashlib.sha256(found[1].text.encode()).hexdigest().startswith("e3b0c442")


def test_patience_pairs_equal_lines_in_order():
    assert line_dedup.patience([1, 2, 3, 4], [9, 2, 3, 8, 4]) == [(1, 1), (2, 2), (3, 4)]
    assert line_dedup.patience([1, 1, 2], [1, 2]) == [(0, 0), (2, 1)]
    assert line_dedup.patience([], [1]) == []


def test_shared_lines_go_from_the_later_document(spark):
    licence, other = "This made-up licence line is in many documents.", "Another made-up line that two documents share."
    texts = {**ODD, 10: f"first\n{licence}\n\n{other}", 11: f"own line\n{licence}\nown end", 12: f"{other}\n{licence}\nshort", 13: f"first\n{licence}\n\n{other}"}
    kept = line_dedup.remove_shared_lines(documents(spark, texts))
    assert kept.columns == documents(spark, ODD).columns
    found = {r.doc_id: r.text for r in kept.collect()}
    assert found[10] == texts[10] and found[11] == "own line\nown end"
    assert licence in found[12] or other in found[12], "lines in another order are not one block"
    assert found[13].strip() == "" and found[1] is None and found[6] == found[7] == "same text"


def test_a_line_goes_though_the_first_document_has_it_elsewhere(spark):
    one, two, three = (f"Made-up line {x} that is long enough to be compared." for x in ("one", "two", "three"))
    texts = {1: f"{one}\n{two}", 2: f"own\n{one}", 3: f"{two}\nother", 4: f"{two}\n{one}\nlast", 5: f"{three}\nx\n{three}", 6: f"before\n{three}\nafter"}
    found = {r.doc_id: r.text for r in line_dedup.remove_shared_lines(documents(spark, texts)).collect()}
    assert found == {1: texts[1], 2: "own", 3: "other", 4: "last", 5: texts[5], 6: "before\nafter"}


def test_blocks_of_short_lines_are_shared_too(spark):
    menu = "\n".join(f"entry {i}" for i in range(9))
    texts = {1: menu, 2: menu, 3: f"top\n{menu}\nend", 4: "entry 1\nentry 2\nentry 3\nnew", 5: "entry 1\nentry 3\nentry 5\nentry 7\nentry 8", 6: menu}
    found = {r.doc_id: r.text for r in line_dedup.remove_shared_lines(documents(spark, texts)).collect()}
    assert found == {1: menu, 2: "", 3: "top\nend", 4: texts[4], 5: texts[5], 6: ""}


def test_long_documents_lose_their_lines_in_one_pass(spark):
    lines = [f"made-up line number {i} of a very long document" for i in range(60_000)]
    own = [f"own line {i} that only the copy has between the others" for i in range(20_000)]
    mixed = [x for i, line in enumerate(lines) for x in ([line, own[i // 3]] if i % 3 == 0 else [line])]
    table = documents(spark, {1: "\n".join(lines), 2: "\n".join(mixed)}).withColumn("__lines", F.lit("x"))
    found = {r.doc_id: r.text for r in line_dedup.remove_shared_lines(table).collect()}
    assert found == {1: "\n".join(lines), 2: "\n".join(own)}


def test_splitting_large_batches_takes_little_memory():
    """Made-up texts of 12 MB in one batch."""
    batch = pa.RecordBatch.from_pydict({"text": ["abcd " * 2_000] * 1_200})
    text_words.split(batch["text"].slice(0, 1))
    tracemalloc.start()
    count = sum(len(text_words.split(part["text"]).starts) for part in text_words.slices(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == 2_400_000
    assert peak < 18 << 20
