"""The Portuguese stemmer against pairs published with the algorithm."""

from __future__ import annotations

import tracemalloc

import pytest

from confab.functions.stemming import portuguese_stem

PUBLISHED = """
boataria boat, boates boat, bobagens bobagens, bobalhões bobalhõ, bobear bob, bobeira bobeir, bocadas boc, bocadinho bocadinh,
bodoque bodoqu, boemia boem, boêmio boêmi, bogotá bogot, boiando boi, quiabo quiab, quicaram quic, quietos quiet, quilométricas quilométr,
quimicamente quimic, química químic, quinhentos quinhent
"""


@pytest.mark.parametrize("pair", [p.strip() for p in PUBLISHED.split(",")])
def test_published_pairs(pair):
    word, stem = pair.split()
    assert portuguese_stem(word) == stem


def test_verb_forms_meet_and_short_words_stay():
    assert len({portuguese_stem(w) for w in ("vender", "vendemos", "vendendo", "vendeu", "vendas")}) == 1
    assert [portuguese_stem(w) for w in ("", "a", "é", "2024", "crm")] == ["", "a", "é", "2024", "crm"]


def test_remembered_stems_take_little_memory():
    """A vocabulary of 150,000 made-up words must not stay in memory."""
    portuguese_stem.cache_clear()
    tracemalloc.start()
    for i in range(150_000):
        portuguese_stem(f"x{i}")
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 12 << 20
