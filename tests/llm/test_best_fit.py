"""Whole-document packing: exact ids, no gaps, and few sequences."""

from __future__ import annotations

import os
import sys
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

sys.path.insert(0, os.path.dirname(__file__))
from made_up import ODD, documents, words

from confab.llm import best_fit


def _plain_best_fit(counts: np.ndarray) -> int:
    rooms: list[int] = []
    for length in np.repeat(np.arange(len(counts)), counts)[::-1].tolist():
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=rooms.__getitem__)] -= length
        else:
            rooms.append(len(counts) - 1 - length)
    return len(rooms)


@pytest.mark.parametrize("kind", ["mixed", "too long for two", "few", "one length", "none"])
def test_plan_holds_every_piece_in_few_sequences(kind):
    size, chance = 512, np.random.default_rng(5)
    lengths = {
        "mixed": np.minimum(chance.lognormal(4.5, 1, 3000).astype(int) + 1, size),
        "too long for two": chance.integers(260, 513, 2000),
        "few": chance.integers(1, 513, 9),
        "one length": np.full(5000, 171),
        "none": np.zeros(0, int),
    }[kind]
    counts = np.bincount(lengths, minlength=size + 1)
    plan = best_fit.plan_sequences(counts)
    owner = np.repeat(np.arange(len(plan.times)), np.diff(plan.starts))
    assert (np.bincount(plan.lengths, plan.times[owner], size + 1) == counts).all()
    assert not len(owner) or np.bincount(owner, plan.lengths).max() <= size
    assert plan.times.sum() <= 1.002 * _plain_best_fit(counts)


def test_a_plan_for_many_pieces_is_as_short():
    counts = np.zeros(129, np.int64)
    counts[1:100] = 10**9
    plan = best_fit.plan_sequences(counts)
    assert counts @ np.arange(129) / 128 <= plan.times.sum() <= 1.01 * (counts @ np.arange(129)) / 128


def test_packed_documents_are_whole(spark):
    texts = {**ODD, **{i: words(i, i + i % 70) for i in range(10, 300)}, 400: words(0, 500)}
    del texts[5]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = best_fit.pack_whole(documents(spark, texts), size=256).collect()
    sequences, own = defaultdict(list), defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
        own[r.doc_id].append((r.piece, r.start, r.length, bytes(r.ids)))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    for i, text in texts.items():
        ids = np.frombuffer(b"".join(x for *_, x in sorted(own[i])), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [(p, s, n) for p, s, n, _ in sorted(own[i])] == [(k, 256 * k, min(256, len(ids) - 256 * k)) for k in range(-(-len(ids) // 256))]
    assert best_fit.pack_whole(documents(spark, {}).limit(0)).collect() == []
