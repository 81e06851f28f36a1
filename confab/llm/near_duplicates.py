"""Near-duplicate documents by bottom-k sketches.

A document is the set of its word shingles, its sketch the ``k`` smallest hashes
of the set.  Inverted lists of retained values bring together documents whose
sketches overlap; the similarity estimated from the sketch of their union rules
out most chance meetings; full sets decide.  Of a list only links to its most
typical member are followed, so a large group of copies never gives all pairs;
members of one rough group are then compared in blocks of bounded size, which
finds the links that don't go through that member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confab.llm import words
from confab.llm.tables import read_table, saved
from confab.operators.network import connected_components

SKETCH_SIZE = 24
#: Documents and shingles that one task compares with each other at most (one document at least).
BLOCK_DOCUMENTS = 400
BLOCK_SHINGLES = 1_500_000
#: Sketches of documents that both resemble a third one may differ more than those of a linked pair.
_ROUGH_SIMILARITY = 0.4


def _sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, one text after the other, and their bounds."""
    pieces = words.split(column, lower=True)
    start, owner = words.window_owner(pieces.bounds, width)
    hashes = words.windows(pieces.hashes, width)[start] if len(start) else np.zeros(0, np.uint64)
    count = np.diff(pieces.bounds)
    short = np.flatnonzero((count > 0) & (count < width))
    whole = words.range_hashes(pieces.hashes, pieces.bounds[short], pieces.bounds[short + 1])
    hashes, owner = np.concatenate([hashes, whole]), np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(column) + 1))


def sketches(documents: DataFrame, shingle_words: int, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """``doc_id, n_shingles``, a 128-bit fingerprint of the set (``a, b``) and its ``sketch``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            hashes, bounds = _sets(batch["text"], shingle_words)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(h)]) for h in (hashes, words.scramble(hashes))]
            size = np.diff(bounds)
            kept = np.minimum(size, sketch_size)
            ends = np.concatenate([[0], np.cumsum(kept)])
            at = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], kept)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(size, pa.int64()),
                **{name: pa.array(words.signed(s[bounds[1:]] - s[bounds[:-1]]), pa.int64()) for name, s in zip("ab", sums)},
                "sketch": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words.signed(hashes[at]), pa.int64())),
            })

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_shingles long, a long, b long, sketch array<long>")


def _candidates(distinct: DataFrame) -> DataFrame:
    """Pairs ``u, v`` of documents that may be linked, each with a typical or the least typical member of an inverted list."""
    keys = F.expr("transform(sequence(1, size(sketch) - 1), i -> xxhash64(sketch[i - 1], sketch[i]))")
    # Two neighbouring values make a list: a pair at 0.8 shares about 15 of 23, others hardly any.
    entries = distinct.where(F.size("sketch") > 1).select("doc_id", F.explode(keys).alias("key"))
    lists = entries.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    entries = saved(entries.join(lists, "key"), "inverted-lists")
    typical = entries.groupBy("doc_id").agg(F.sum("members").alias("weight"))
    entries = entries.select("key", "doc_id").join(typical, "doc_id")
    member = F.struct("weight", "doc_id")
    ends = entries.groupBy("key").agg(F.max(member).alias("most"), F.min(member).alias("least"))
    pairs = entries.join(ends, "key").select(F.col("doc_id").alias("u"), F.explode(F.array("most.doc_id", "least.doc_id")).alias("v"))
    pairs = pairs.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    sketch = lambda name: distinct.select(F.col("doc_id").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    union = F.slice(F.array_sort(F.array_union("sketch_u", "sketch_v")), 1, SKETCH_SIZE)
    common = F.size(F.array_intersect(union, F.array_intersect("sketch_u", "sketch_v")))
    return pairs.join(sketch("u"), "u").join(sketch("v"), "v").where(common >= _ROUGH_SIMILARITY * F.size(union)).select("u", "v")


def _linked(members: pa.Table, percent: int) -> pa.Table:
    """For each document of a block, the smallest one that links of at least ``percent`` similarity reach."""
    members = members.sort_by("doc_id")
    ids = members["doc_id"].to_numpy()
    sets = [np.frombuffer(x.as_py(), np.uint64) for x in members["shingles"]]
    size = np.array([len(s) for s in sets])
    flat, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), size)
    shared = count[column] > 1
    number = np.cumsum(count > 1) - 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for first in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        part = np.zeros((len(sets), width), np.float32)
        part[row[a:b], column[a:b] - first] = 1
        common += part @ part.T
    near = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    label = np.full(len(sets), -1)
    for i in range(len(sets)):
        reached = np.array([i]) if label[i] < 0 else np.zeros(0, int)
        while len(reached):
            label[reached] = i
            reached = np.flatnonzero(near[reached].any(axis=0) & (label < 0))
    return pa.table({"u": pa.array(ids, pa.int64()), "v": pa.array(ids[label], pa.int64())})


def _block_links(blocks: DataFrame, keys: list[str], percent: int) -> DataFrame:
    return blocks.groupBy(*keys).applyInArrow(lambda table: _linked(table.select(["doc_id", "shingles"]), percent), "u long, v long").where("u != v")


def _links(documents: DataFrame, groups: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links within rough groups (``node, label``), as pairs that connect what links connect."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            hashes, bounds = _sets(batch["text"], shingle_words)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].cast(pa.int64()), "label": batch["label"].cast(pa.int64()),
                "size": pa.array(np.diff(bounds), pa.int64()),
                "shingles": pa.array([hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
            })

    texts = documents.select("doc_id", "text").join(groups.withColumnRenamed("node", "doc_id"), "doc_id")
    sets = saved(texts.select("doc_id", "text", "label").mapInArrow(run, "doc_id long, label long, size long, shingles binary"), "shingle-sets")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("size") / BLOCK_SHINGLES))
    sizes = sets.groupBy("label").agg(blocks.alias("blocks"))
    members = sets.join(sizes, "label").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    links = saved(_block_links(members, ["label", "block"], percent), "links")
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    # In groups of several blocks, whatever isn't yet in the group's largest part is compared with all blocks.
    parts = connected_components(links)
    part = F.coalesce(F.col("part"), F.col("doc_id"))
    large = large.join(parts.select(F.col("node").alias("doc_id"), F.col("label").alias("part")), "doc_id", "left").withColumn("part", part)
    counts = large.groupBy("label", "part").agg(F.count("*").alias("n"))
    main = counts.groupBy("label").agg(F.max(F.struct("n", "part"))["part"].alias("main"))
    large = large.join(main, "label")
    every = F.expr("explode(sequence(0L, blocks - 1))")
    asked = large.where("part != main").select("doc_id", "shingles", "label", F.col("block").alias("asked"), every.alias("block"))
    groups_asked = asked.select("label", "asked").distinct()
    given = large.select("doc_id", "shingles", "label", "block").join(groups_asked, "label")
    both = asked.unionByName(given).dropDuplicates(["doc_id", "label", "asked", "block"])
    return links.unionAll(_block_links(both, ["label", "asked", "block"], percent))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of at least ``percent`` in a hundred.

    Returns ``doc_id, n_shingles, component_id, kept`` for every document: the size
    of its shingle set, the smallest ``doc_id`` of its group, and whether it is that
    one.  Words are folded to lower case (A-Z); a text with fewer words than a
    shingle is one shingle; NULL, empty and blank texts are linked with nothing.
    ``doc_id`` must be a whole number.
    """
    found = saved(sketches(documents, shingle_words), "sketches")
    same = found.where("n_shingles > 0").groupBy("n_shingles", "a", "b").agg(F.min("doc_id").alias("first"))
    found_first = found.join(same, ["n_shingles", "a", "b"], "left").withColumn("first", F.coalesce("first", "doc_id"))
    distinct = saved(found_first.where("n_shingles > 0 and doc_id = first").select("doc_id", "sketch"), "distinct-sets")
    rough = connected_components(_candidates(distinct))
    groups = connected_components(_links(documents, rough, shingle_words, percent).distinct())
    component = F.coalesce("label", "first")
    return (
        found_first.select("doc_id", "n_shingles", "first")
        .join(groups.withColumnRenamed("node", "first"), "first", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of four words."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=4)
