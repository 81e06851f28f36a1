"""Language, toxicity, secrets, benchmark copies, packing, archives and the pipeline."""

from __future__ import annotations

import os
import random
import re
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline

sys.path.insert(0, os.path.dirname(__file__))
from made_up import ODD, documents, words

from confab.llm import decontamination, language, packing, secret_scan, toxicity, warc


def test_language_of_held_out_documents(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = [r for r in language.document_languages(spark, sf001).collect() if r.held_out]
    assert found and sum(r.lang_pred == truth[r.doc_id] for r in found) > 0.93 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_language_of_odd_texts(spark):
    table = documents(spark, {**ODD, 8: "123 456 !"})
    dictionaries = {"aa": b"lorem ipsum dolor sit amet " * 9, "bb": b"0123 something else entirely " * 9}
    found = {r.doc_id: r for r in language.identify_language(table, dictionaries).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 8)] == ["und"] * 4 and found[4].lang_pred in dictionaries
    assert {r.lang_pred for r in language.identify_language(table, {}).collect()} == {"und"}
    assert language.train_dictionaries(table.where("false")) == {}


def test_disguised_words_are_restored(spark, sf001):
    restorer = toxicity.Restorer(toxicity.character_model(spark.read.parquet(f"{sf001}/documents.parquet")))
    # Made-up insults in disguised spelling.
    for text, plain in {"you stup1d": "you stupid", "a m.o.r.o.n": "a moron", "s c u m": "scum", "$cum": "scum", "m0r0n": "moron", "hat3": "hate", "7he": "the"}.items():
        assert restorer.restore(text) == plain
    for text in ("plain words", "in 2024 and 37", "signs $$$ after***", ""):
        assert restorer.restore(text) == text


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    found = [r for r in toxicity.document_toxicity(spark, folder).collect() if r.held_out and toxic.get(r.doc_id) is not None]
    assert sum(r.predicted == toxic[r.doc_id] for r in found) > 0.95 * len(found)
    table = documents(spark, ODD)
    assert {r.score for r in toxicity.score_toxicity(table, None).collect()} == {0.0}


def test_secrets_match_plain_expressions(spark):
    # Made-up credentials.
    texts = {**ODD, 10: "é api_key = 'abcdefghijkl' token: short", 11: "AKIA" + "B" * 14 + " " + "0123456789abcdef" * 2, 12: "ſecret=abcdefghijklmnop PassWD=abcdefghijklm", 13: "ghp_" + "a" * 36}
    for row in secret_scan.find_secrets(documents(spark, texts)).collect():
        expected = [
            (m.start(), order, m.end())
            for order, rule in enumerate(secret_scan.RULES)
            for m in re.finditer(rule.pattern, texts[row.doc_id] or "")
            if len(m[rule.group]) >= rule.least
        ]
        assert [(s.start, s.end) for s in row.spans] == [(a, b) for a, _, b in sorted(expected)]
    long = spark.createDataFrame([(1, "eyJ" * 1_000_000), (2, "z" * 2_000_000 + " eyJaaaaaaaaaa.eyJbbbbbbbbbb.cccccccccc")], "doc_id long, text string")
    assert {r.doc_id: [s.kind for s in r.spans] for r in secret_scan.find_secrets(long).collect()} == {1: [], 2: ["web_token"]}
    assert secret_scan.trigram_query("[0-9a-f]{16,}") is None
    assert secret_scan.trigram_query("ab(cd|xy)?e") == [frozenset({b"abe"}), frozenset({b"abc", b"bcd", b"cde"}), frozenset({b"abx", b"bxy", b"xye"})]


def test_benchmark_copies_are_found_and_clean_documents_kept(spark):
    item = words(0, 30)
    edited = item.replace("w5 ", "x ").replace("w14 ", "").replace("w22 ", "w22 y ")
    table = documents(spark, {**ODD, 10: f"before {item} after", 11: f"before it {edited} after", 12: words(10, 16), 13: words(40, 90)})
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "a b"), (1, item)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_benchmark_items(table, benchmark).collect()}
    assert set(found) == {10, 11} and found[10].score == 1.0
    assert (found[10].first_word, found[10].last_word) == (1, 31) and found[11].first_word == 2
    assert {r.doc_id for r in decontamination.drop_contaminated(table, benchmark).collect()} == {*ODD, 12, 13}
    assert decontamination.find_benchmark_items(table, benchmark.where("false")).collect() == []


def test_edited_benchmark_copies_are_found_alone_and_repeated(spark):
    items, texts = {}, {}
    for share in (15, 20, 25):
        for copies in (1, 30):
            item = len(items)
            items[item] = words(100 * item, 100 * item + 40)
            edited = items[item].split()
            for place in random.Random(share).sample(range(40), 40 * share // 100):  # made-up edits
                edited[place] = f"new{place}"
            texts |= {100 * item + k: f"before {' '.join(edited)} after" for k in range(copies)}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontamination.find_benchmark_items(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i // 100) for i in texts}


def test_phrases_that_many_items_share_change_no_result(monkeypatch):
    phrase = "which of the following is "
    items = [(i, phrase + words(20 * i, 20 * i + 12)) for i in range(300)]
    items += [(300 + i, " ".join(random.Random(i).choices("abcdef", k=i % 14))) for i in range(60)]
    texts = [None, "", f"x {phrase} y", f"{phrase}{words(40, 46)} x {words(47, 52)}", " ".join(phrase + words(20 * i, 20 * i + 9) for i in range(40))]
    texts += [" ".join(random.Random(-i).choices("abcdef", k=i)) for i in range(60)]
    found = []
    for rare in (0, 8, len(items)):
        monkeypatch.setattr(decontamination, "RARE_ITEMS", rare)
        found.append(sorted(decontamination.Finder(decontamination.Items(items), 0.5).find(pa.array(texts))))
    assert found[0] == found[1] == found[2]
    assert {item for text, item, *_ in found[0] if text == 3} == {2} and {item for text, item, *_ in found[0] if text == 4} == set(range(40))


def test_packed_ids_are_those_of_the_tokenizer(spark):
    signs = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "<|endof", "text|>", "'", "s", "re", "A", "é", "e\u0301", "1", "٣", ".", "$", "=\u0338", "_", " ", "\u00a0", "İ", "日本", "\x85"]
    mixed = {20 + i: "".join(random.Random(i).choices(signs, k=30)) for i in range(100)}
    texts = {**ODD, 10: "It's 12 o'clock, İx <|endoftext|> ﬁne.", 11: words(0, 200), **mixed}
    del texts[5]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = sorted(packing.pack(documents(spark, texts), length=64).collect(), key=lambda r: (r.sequence_id, r.offset))
    at = 0
    for r in pieces:
        assert (r.sequence_id, r.offset) == divmod(at, 64)
        at += r.length
    for i, text in texts.items():
        own = sorted((r.start, bytes(r.ids)) for r in pieces if r.doc_id == i)
        assert np.frombuffer(b"".join(x for _, x in own), "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    assert packing.pack(documents(spark, {}).limit(0)).collect() == []


def test_archive_round_trip(spark, tmp_path):
    pages = {1: "<p>é</p>", 2: None, 3: "", 4: "<p>é</p>", 5: "\r\n\r\nWARC/1.1\r\n\r\n", 6: "x" * 3_000_000}
    table = spark.createDataFrame([(i, f"http://a.example/{i} \r\n", html) for i, html in pages.items()], "page_id long, url string, html string")
    index = warc.write_archive(table, f"file://{tmp_path}/archive")
    found = {r.page_id: r for r in warc.read_archive(index).collect()}
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {1: 4, 2: 3}
    for i in (3, 4, 5, 6):
        assert bytes(found[i].payload).decode() == (pages[i] or "")
    assert found[1].payload_bytes == 9 and found[1].payload_digest == found[4].payload_digest
    assert [r.page_id for r in warc.fetch_records(index.where("page_id = 5")).collect()] == [5]


def test_pipeline_keeps_clean_documents(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, table, sf001)
        assert kept.columns == table.columns, name
        count = kept.count()
        assert 0.8 * table.count() < count, name
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` != 4096").count() <= 1
    assert packed.count() > 0


def test_pipeline_stages_with_odd_texts_and_near_copies(spark, tmp_path):
    lines = [f"line {i} of a made-up report that people keep and copy" for i in range(60)]
    edited = [*lines[:30], "one line that somebody has changed in this copy", *lines[31:]]
    texts = {**ODD, 20: "\n".join(lines), 21: "\n".join(edited), 22: "\n".join(f"own line {i} about something else" for i in range(40))}
    table = documents(spark, texts)
    spark.createDataFrame([(1, words(900, 930))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.remove_shared_lines(spark, table, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} >= {20, 22} and kept.where("doc_id = 21").isEmpty(), "no scrap of the near copy"
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, table.limit(0), str(tmp_path)).collect() == [], name
        found = {r.doc_id for r in stage(spark, table, str(tmp_path)).collect()}
        assert {20, 22} <= found, name
    with pytest.raises(ValueError, match="lang"):
        corpus_pipeline.keep_known_languages(spark, table.withColumn("lang", F.lit(None).cast("string")), str(tmp_path))
