"""Removing lines that earlier documents have too.

Documents are compared through their runs: neighbouring lines that together just
reach the least size of a block, so one long line or several short ones.  Any
block that two documents share is made of runs that both have.

A run that two or more earlier documents have goes wherever it stands.  One that
a single earlier document has goes if it is there in the same order: the two
documents are aligned with patience diff, and the common blocks go from the later
one.  So each run brings one pair of documents together at most, and a line that
is everywhere costs no more than a rare one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confab.llm import words
from confab.llm.tables import read_table, saved

MIN_LINE_BYTES = 30


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs``, sorted by the first number, in which the second rises too."""
    tails: list[int] = []
    ends: list[int] = []
    before = []
    for i, (_, b) in enumerate(pairs):
        at = bisect_left(tails, b)
        before.append(ends[at - 1] if at else -1)
        tails[at : at + 1] = [b]
        ends[at : at + 1] = [i]
    chain, i = [], ends[-1] if ends else -1
    while i >= 0:
        chain.append(pairs[i])
        i = before[i]
    return chain[::-1]


def _numbered(lines: list[int]) -> list[tuple[int, int]]:
    """Each line with the number of equal ones before it."""
    seen: Counter[int] = Counter()
    found = []
    for x in lines:
        found.append((x, seen[x]))
        seen[x] += 1
    return found


def patience(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Positions of equal lines in ``a`` and ``b`` that a patience diff pairs, in order.

    Lines that are unique on both sides anchor the alignment; equal neighbours of
    an anchor extend it, and what lies between anchors is aligned in the same way.
    Where no line is unique, the first, second, ... copies of a line belong together.
    """
    matched, open_parts = [], [(0, len(a), 0, len(b))]
    while open_parts:
        a0, a1, b0, b1 = open_parts.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matched.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matched.append((a1, b1))
        count_a, count_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {x: i for i, x in enumerate(b[b0:b1], b0) if count_b[x] == 1}
        anchors = _longest_rising([(i, place[x]) for i, x in enumerate(a[a0:a1], a0) if count_a[x] == 1 and x in place])
        if not anchors and count_a.keys() & count_b.keys():
            place = {x: i for i, x in enumerate(_numbered(b[b0:b1]), b0)}
            anchors = _longest_rising([(i, place[x]) for i, x in enumerate(_numbered(a[a0:a1]), a0) if x in place])
        if anchors:
            for (i, j), (k, m) in zip([(a0, b0), *anchors], [*anchors, (a1, b1)]):
                open_parts.append((i, k, j, m))
    return sorted(matched)


def _runs(pieces: words.Pieces, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line, line after the last and text of all runs, in the order of the texts.

    A run is the shortest one of at least ``min_bytes`` from a line on, or up to a
    line; the latter cover the short lines at the end of a block.
    """
    total = np.concatenate([[0], np.cumsum(pieces.ends - pieces.starts)])
    owner = np.repeat(np.arange(len(pieces.bounds) - 1), np.diff(pieces.bounds))
    line = np.arange(len(owner))
    end = np.searchsorted(total, total[:-1] + min_bytes)
    start = np.searchsorted(total, total[1:] - min_bytes, "right") - 1
    onward = end <= pieces.bounds[1:][owner]
    # Most runs up to a line are also the shortest from their first line on.
    back = (start >= pieces.bounds[:-1][owner]) & (end[start] != line + 1)
    first, last = np.concatenate([line[onward], start[back]]), np.concatenate([end[onward], line[back] + 1])
    text = np.concatenate([owner[onward], owner[back]])
    order = np.argsort(text, kind="stable")
    return first[order], last[order], text[order]


def _lines(documents: DataFrame, min_line_bytes: int) -> DataFrame:
    """Hashes, numbers and sizes in bytes of every document's lines that aren't empty, and its runs.

    ``runs`` has the hash of each run, ``run_lines`` the numbers of its lines.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            pieces = words.split(batch["text"], words.NEW_LINE)
            breaks = np.concatenate([[0], np.cumsum(pieces.data == 10)])
            _, offsets = words.text_bytes(batch["text"])
            number = breaks[pieces.starts] - np.repeat(breaks[offsets[:-1]], np.diff(pieces.bounds))
            bounds = pa.array(pieces.bounds, pa.int32())
            column = lambda values, kind: pa.ListArray.from_arrays(bounds, pa.array(values, kind))
            first, last, text = _runs(pieces, min_line_bytes)
            run_bounds = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)), pa.int32())
            ends = np.concatenate([[0], np.cumsum(last - first)])
            members = np.arange(ends[-1]) + np.repeat(first - ends[:-1], last - first)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "hashes": column(words.signed(pieces.hashes), pa.int64()),
                "numbers": column(number, pa.int32()),
                "sizes": column(pieces.ends - pieces.starts, pa.int32()),
                "runs": pa.ListArray.from_arrays(run_bounds, pa.array(words.signed(words.range_hashes(pieces.hashes, first, last)), pa.int64())),
                "run_lines": pa.ListArray.from_arrays(run_bounds, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(number[members], pa.int32()))),
            })

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, hashes array<long>, numbers array<int>, sizes array<int>, runs array<long>, run_lines array<array<int>>"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def shared_lines(documents: DataFrame, min_line_bytes: int = MIN_LINE_BYTES) -> DataFrame:
    """Numbers of the lines to delete from each document that has any: ``doc_id, lines``."""
    lines = saved(_lines(documents, min_line_bytes), "lines")
    runs = lines.select("doc_id", F.explode(F.arrays_zip("runs", "run_lines")).alias("run")).select("doc_id", F.col("run.runs").alias("run"), F.col("run.run_lines").alias("lines"))
    first = runs.groupBy("run").agg(F.min("doc_id").alias("earlier"), F.max("doc_id").alias("last")).where("earlier < last").drop("last")
    shared = saved(runs.join(first, "run").where("doc_id > earlier"), "shared_runs")
    shared = shared.join(shared.groupBy("run").agg(F.min("doc_id").alias("second")), "run")
    frequent = shared.where("doc_id > second").select("doc_id", "lines")
    pairs = shared.where("doc_id = second").select("doc_id", "earlier").distinct()
    both = pairs.join(lines, "doc_id").join(lines.select(F.col("doc_id").alias("earlier"), F.col("hashes").alias("other")), "earlier")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for own, other, numbers, sizes in zip(*(batch[c] for c in ("hashes", "other", "numbers", "sizes"))):
                numbers, sizes, lost = numbers.as_py(), sizes.as_py(), []
                block, before = [], (-2, -2)
                for i, j in [*patience(own.as_py(), other.as_py()), (-1, -1)]:
                    if (i - 1, j - 1) != before or i < 0:
                        if sum(sizes[k] for k in block) >= min_line_bytes:
                            lost += [numbers[k] for k in block]
                        block = []
                    block.append(i)
                    before = (i, j)
                found.append(lost)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "lines": pa.array(found, pa.list_(pa.int32()))})

    kind = documents.schema["doc_id"].dataType.simpleString()
    aligned = both.select("doc_id", "hashes", "numbers", "sizes", "other").mapInArrow(run, f"doc_id {kind}, lines array<int>")
    # A document has at most two runs, and so two partners, for each of its lines.
    return aligned.where(F.size("lines") > 0).unionAll(frequent).groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines"))


def remove_shared_lines(documents: DataFrame, min_line_bytes: int = MIN_LINE_BYTES) -> DataFrame:
    """The documents, all columns, without the lines that they share with earlier ones.

    Earlier means a smaller ``doc_id``.  Blocks of fewer than ``min_line_bytes``
    bytes stay, and so do lines that only one earlier document has, in another order
    or fewer times.  ``text`` loses the deleted lines; NULL stays NULL, and a full copy
    becomes an empty text.
    """
    deleted = shared_lines(documents, min_line_bytes).select(F.col("doc_id").alias("__id"), F.array_sort("lines").alias("__lines"))
    joined = documents.join(deleted, documents["doc_id"] == deleted["__id"], "left")
    document = F.struct(*(documents[c].alias(c) for c in documents.columns)).alias("document")
    # Lines are split in a step of their own: within the next one they would be split again for every deleted line.
    rows = joined.select(document, deleted["__lines"].alias("gone"), F.split(documents["text"], "\n").alias("lines"))
    ends = F.zip_with(F.concat(F.array(F.lit(-1)), "gone"), F.concat("gone", F.array(F.size("lines"))), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    between = F.transform(ends, lambda x: F.slice("lines", x["a"] + 2, x["b"] - x["a"] - 1))
    text = F.when(F.col("gone").isNull(), F.col("document.text")).otherwise(F.array_join(F.flatten(between), "\n"))
    return rows.select(*(text.alias("text") if c == "text" else F.col("document").getField(c).alias(c) for c in documents.columns))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text and number of lines of every document after the lines of earlier documents are gone."""
    kept = remove_shared_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "text", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).alias("n_lines"))
