"""Removing passages that an earlier document already has.

A passage counts from ``width`` words.  The Rabin-Karp hashes of all windows of
that width decide, but few of them have to travel: windows in a row that share
their smallest word-group hash (their anchor) form a run, equal windows always
have equal anchors, and equal runs are settled as a whole.  Single windows are
compared only where one anchor has several different runs, as at the ends of
copied passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confab.llm import words
from confab.llm.tables import read_table, saved

WINDOW_WORDS = 50
_ANCHOR_WORDS = 8


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` values in a row."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _runs(documents: DataFrame, width: int) -> DataFrame:
    """Runs of windows: ``doc_id, anchor, run`` (hash of all its words), ``start`` (first word), ``size`` (windows)."""
    anchor_words = min(_ANCHOR_WORDS, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            pieces = words.split(batch["text"])
            start, owner = words.window_owner(pieces.bounds, width)
            if not len(start):
                continue
            anchor = _sliding_min(words.windows(pieces.hashes, anchor_words), width - anchor_words + 1)[start]
            new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])]))
            size = np.diff(np.append(new, len(start)))
            first = start[new]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].take(pa.array(owner[new])),
                "anchor": pa.array(words.signed(anchor[new]), pa.int64()),
                "run": pa.array(words.signed(words.range_hashes(pieces.hashes, first, first + size + width - 1)), pa.int64()),
                "start": pa.array(first - pieces.bounds[owner[new]], pa.int32()),
                "size": pa.array(size, pa.int32()),
            })

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, anchor long, run long, start int, size int")


def _window_rows(texts: DataFrame, width: int) -> DataFrame:
    """Hash and place of the windows in some runs of each text (column ``runs``, of start and size)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            pieces = words.split(batch["text"])
            hashes = words.windows(pieces.hashes, width)
            runs = batch["runs"]
            flat = runs.flatten()
            size = flat.field("size").to_numpy()
            owner = np.repeat(np.repeat(np.arange(len(runs)), np.diff(runs.offsets.to_numpy())), size)
            within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            start = np.repeat(flat.field("start").to_numpy(), size) + within
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].take(pa.array(owner)),
                "window": pa.array(words.signed(hashes[pieces.bounds[owner] + start]), pa.int64()),
                "start": pa.array(start, pa.int32()),
            })

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text", "runs").mapInArrow(run, f"doc_id {kind}, window long, start int")


def repeated_ranges(documents: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Ranges of words, ``doc_id, start, end``, covered by windows that a smaller ``doc_id`` has too."""
    runs = saved(_runs(documents, width), "runs")
    anchors = (
        runs.groupBy("anchor")
        .agg(F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest"), F.min("run").alias("a"), F.max("run").alias("b"))
        .where("lowest < highest")
        .select("anchor", (F.col("a") != F.col("b")).alias("differs"))
    )
    shared = saved(runs.join(anchors, "anchor"), "shared-runs")
    firsts = shared.groupBy("anchor", "run").agg(F.min("doc_id").alias("first"))
    placed = shared.join(firsts, ["anchor", "run"])
    whole = placed.where("doc_id > first").select("doc_id", "start", (F.col("start") + F.col("size") + (width - 1)).alias("end"))
    open_runs = placed.where("doc_id = first and differs").groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("runs"))
    windows = saved(_window_rows(documents.select("doc_id", "text").join(open_runs, "doc_id"), width), "windows")
    lowest = windows.groupBy("window").agg(F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest")).where("lowest < highest")
    single = windows.join(lowest, "window").where("doc_id > lowest").select("doc_id", "start", (F.col("start") + width).alias("end"))
    return whole.unionAll(single)


def remove_repeated_passages(documents: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Every document without the words that belong to a repeated passage.

    Returns ``doc_id, text, n_words, n_removed``; ``text`` has the words that stay,
    joined by one space.  All windows are judged on the text as given.  NULL and
    empty texts have no words; a text shorter than ``width`` words loses none.
    """
    # A document has no more ranges than words.
    removed = repeated_ranges(documents, width).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            texts, counts, lost = [], [], []
            for text, ranges in zip(batch["text"], batch["ranges"]):
                found = (text.as_py() or "").encode().split()
                counts.append(len(found))
                if ranges.is_valid:
                    change = np.zeros(len(found) + 1, np.int64)
                    np.add.at(change, ranges.values.field("start").to_numpy(), 1)
                    np.add.at(change, ranges.values.field("end").to_numpy(), -1)
                    found = [found[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                lost.append(counts[-1] - len(found))
                texts.append(b" ".join(found).decode())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "text": pa.array(texts, pa.string()),
                "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(lost, pa.int64()),
            })

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").join(removed, "doc_id", "left").mapInArrow(run, f"doc_id {kind}, text string, n_words long, n_removed long")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Number of words of every document, how many of them repeat an earlier one, and a checksum of the rest."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
