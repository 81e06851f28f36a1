"""The manifest against a plain version that hashes whole levels."""

from __future__ import annotations

import hashlib
import os
import sys

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))
from made_up import ODD, documents

from confab.llm import merkle


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _climb(nodes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The top of a tree and every node's siblings."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for own, i in zip(siblings, at):
            first = i - i % fanout
            own += [x for j, x in enumerate(nodes[first : first + fanout], first) if j != i]
        nodes = [_hash(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
        at = [i // fanout for i in at]
    return nodes[0], siblings


def _manifest(rows: list[tuple], fanout: int) -> list[tuple]:
    def leaf(row: tuple) -> str:
        return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    found = []
    for group in groups:
        own = sorted((r for r in rows if r[1] == group), key=lambda r: (r[0], leaf(r)))
        found.append((own, *_climb([leaf(r) for r in own], fanout)))
    root, above = _climb([top for _, top, _ in found], fanout)
    return sorted(
        (row[0], leaf(row), top, root, _hash(*path, *upper)) for (own, top, paths), upper in zip(found, above) for row, path in zip(own, paths)
    )


@pytest.mark.parametrize(("fanout", "block"), [(2, 4), (3, 9), (2, 256)])
def test_manifest_matches_whole_levels(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(merkle, "BLOCK_NODES", block)
    rows = [(i, "a", f"text {i}") for i in range(37)] + [(i, None, None) for i in range(5)] + [(1, "é", ""), (2, "b", "x"), (2, "b", "x"), (2, "b", "y")]
    table = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, lang string, text string, item string")
    found = merkle.manifest(table, "doc_id", "lang", merkle.leaf_digest(*(F.col(c) for c in ("doc_id", "lang", "text"))), keep=["item"], fanout=fanout)
    root = merkle.fold(F.col("leaf"), F.col("siblings"))
    got = found.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("siblings")), root.alias("folded"), "item").collect()
    assert sorted(tuple(r)[:5] for r in got) == _manifest(rows, fanout)
    assert all(r.folded == r.root and r.item == "extra" for r in got)


def test_a_changed_row_leads_to_another_root(spark):
    table = documents(spark, ODD)
    found = merkle.manifest(table, "doc_id", "lang", merkle.leaf_digest(F.col("doc_id"), F.col("text")))
    changed = merkle.leaf_digest(F.col("doc_id"), F.lit("changed"))
    rows = found.select("root", merkle.fold(changed, F.col("siblings")).alias("other")).collect()
    assert len(rows) == len(ODD) and len({r.root for r in rows}) == 1 and all(r.root != r.other for r in rows)


def test_one_row_and_no_rows(spark):
    table = documents(spark, {1: None})
    row = merkle.manifest(table, "doc_id", "lang", merkle.leaf_digest(F.col("text"))).first()
    assert row.leaf == row.subroot == row.root == _hash("-") and row.siblings == []
    assert merkle.manifest(table.limit(0), "doc_id", "lang", merkle.leaf_digest(F.col("text"))).collect() == []
