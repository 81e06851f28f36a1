"""Finding secrets in documents through an inverted index of trigrams.

Every rule is a regular expression.  The trigrams that any match must contain
are derived from the expression itself as a Boolean query.  Each task indexes
the trigrams of its documents, intersects their posting lists and runs the
expression on the remaining documents only.  A rule without such trigrams, like
a long hexadecimal number, is run on every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from re import _constants, _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confab.llm import words
from confab.llm.tables import read_table


class Rule(NamedTuple):
    """A kind of secret; a match counts if its ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    # Looked for at the start of a run of its characters only, so that long runs are read once.
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("payment_key", r"sk_live_[A-Za-z0-9]{24,}"),
)
BASE_KINDS = ("assign", "access", "hex")
_MOST_ALTERNATIVES = 64


def _literals(items: list, found: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """Extend each alternative, a tuple of literal strings that occur in order, by what ``items`` require.

    The last string is still open: a literal that follows continues it.
    """
    for kind, value in items:
        choices: list[list] | None = None
        if kind is _constants.LITERAL:
            found = [(*x[:-1], x[-1] + chr(value)) for x in found]
            continue
        if kind is _constants.AT:
            continue
        if kind is _constants.SUBPATTERN:
            choices = [list(value[3])]
        elif kind is _constants.BRANCH:
            choices = [list(x) for x in value[1]]
        elif kind is _constants.IN and all(x[0] is _constants.LITERAL for x in value):
            choices = [[x] for x in value]
        elif kind is _constants.MAX_REPEAT and value[:2] == (0, 1):
            choices = [[], list(value[2])]
        if choices is None or len(found) * len(choices) > _MOST_ALTERNATIVES:
            found = list(dict.fromkeys((*x, "") for x in found))
        else:
            found = list(dict.fromkeys(y for choice in choices for y in _literals(choice, found)))
    return found


def trigram_query(pattern: str) -> list[frozenset[bytes]] | None:
    """Trigrams that a text matching ``pattern`` must contain: all those of one of the sets.

    They are in lower case, as the index is.  None if some match has no such trigram.
    """
    query = []
    for strings in _literals(list(_parser.parse(pattern)), [("",)]):
        raw = [s.lower().encode() for s in strings]
        query.append(frozenset(s[i : i + 3] for s in raw for i in range(len(s) - 2)))
    return [x for x in dict.fromkeys(query) if not any(y < x for y in query)] if all(query) else None


class Scanner:
    """Compiled rules with their trigram queries."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(rule, re.compile(rule.pattern), trigram_query(rule.pattern)) for rule in rules]
        trigrams = sorted({t for _, _, query in self.rules for part in query or () for t in part})
        self.number = {t: i + 1 for i, t in enumerate(trigrams)}
        self.wanted = np.zeros(1 << 24, np.uint16)
        for t, i in self.number.items():
            self.wanted[t[0] | t[1] << 8 | t[2] << 16] = i

    def postings(self, column: pa.Array) -> dict[int, np.ndarray]:
        """For each wanted trigram, the texts that contain it."""
        data, offsets = words.text_bytes(column, lower=True)
        wide = data.astype(np.uint32)
        found = self.wanted[wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16] if len(wide) > 2 else np.zeros(0, np.uint16)
        at = np.flatnonzero(found)
        pairs = np.unique(found[at].astype(np.int64) << 32 | (np.searchsorted(offsets, at, "right") - 1))
        numbers, rows = pairs >> 32, pairs & 0xFFFFFFFF
        return {i: rows[np.searchsorted(numbers, i) : np.searchsorted(numbers, i, "right")] for i in self.number.values()}

    def scan(self, column: pa.Array) -> list[list[dict]]:
        """Spans of every text, by start and then by the order of the rules."""
        postings = self.postings(column)
        spans: list[list[tuple[int, int, int]]] = [[] for _ in range(len(column))]
        for order, (rule, pattern, query) in enumerate(self.rules):
            if query is None:
                rows = np.arange(len(column))
            else:
                rows = reduce(np.union1d, (reduce(np.intersect1d, (postings[self.number[t]] for t in part)) for part in query))
            for row in rows.tolist():
                for match in pattern.finditer(column[row].as_py() or ""):
                    if match.end(rule.group) - match.start(rule.group) >= rule.least:
                        spans[row].append((match.start(), order, match.end()))
        return [[{"kind": self.rules[k][0].kind, "start": s, "end": e} for s, k, e in sorted(found)] for found in spans]


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in every whole text: ``doc_id, spans``.

    ``spans`` lists kind, start and end (exclusive) in code points; matches of one
    rule don't overlap.  NULL and empty texts have an empty list.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in words.slices(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "spans": pa.array(scanner.scan(batch["text"]), kind)})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, spans array<struct<kind: string, start: bigint, end: bigint>>")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the basic kinds for every document, a checksum of their places, and all places as text."""
    found = find_secrets(read_table(spark, folder, "documents"))

    def places(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda x: x["kind"].isin(*kinds))

    base = of(*BASE_KINDS)
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(places(base), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
