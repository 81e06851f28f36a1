"""Packing whole documents into as few sequences as possible.

Only the number of pieces of each length matters for how they fit together, so
the search works on that histogram, which never has more rows than a sequence
has tokens.  A configuration is a list of lengths that fills one sequence.  Their
linear program, to cover the histogram with the fewest sequences, is solved by
multiplicative weights: a configuration is worth the product of its lengths'
weights, a knapsack by dynamic programming adds up the worth of all of them and
tells how often each length occurs, and lengths that occur too seldom gain weight
until the histogram is covered.  Rounding draws configurations by their worth;
what they leave is solved again, and a small rest is placed by best fit.  Spark
then looks up every piece's place by its rank among the pieces of its length.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from confab.llm.packing import SEQUENCE_LENGTH, binary_column, default_tokenizer, token_batches
from confab.llm.tables import read_table, saved

END_OF_DOCUMENT = 1
#: Changes of the weights in one solution of the linear program.
WEIGHT_ROUNDS = 12
#: Different configurations drawn from one solution.
DRAWN = 1 << 12
#: A drawn configuration may leave one in so many tokens free; what can't be filled so well is left to best fit.
MOST_FREE = 256
#: Solutions one after the other, each of what the one before left; best fit places the rest, however many.
SOLUTIONS = 16
#: Fewer sequences than this are left to best fit.
REST = 256
_FREE_TOKEN = 1e-5
_LEAST_WORTH = 1e-200
#: Above any rank, so that length and rank make one sortable number.
_KEY = 1 << 48


class Plan(NamedTuple):
    """``times[i]`` sequences hold the pieces ``lengths[starts[i]:starts[i + 1]]`` one after the other."""

    times: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def _worth(weights: np.ndarray) -> np.ndarray:
    """Worth of all lists of lengths that fill each room from 0 up to a whole sequence; weight 0 is that of a free token."""
    steps = weights.copy()
    steps[0], steps[1] = 0, weights[0] + weights[1]
    worth = np.zeros(len(weights))
    worth[0] = 1
    for room in range(1, len(weights)):
        worth[room] = steps[1 : room + 1] @ worth[room - 1 :: -1] if room > 1 else steps[1]
    return worth


def _normalised(weights: np.ndarray) -> np.ndarray:
    """Weights times ``x ** length`` that add up to 1; full configurations keep their share, and no worth overflows."""
    tokens = np.arange(len(weights))
    tokens[0] = 1
    with np.errstate(divide="ignore"):
        logs = np.log(weights)
    low, high = -60.0, 60.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if np.exp(np.minimum(logs + middle * tokens, 50)).sum() > 1 else (middle, high)
    return np.exp(logs + low * tokens)


def solve(counts: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Weights of all lengths (and, at 0, of a free token) whose configurations cover ``counts``, and the worth of each room.

    ``weights`` of a similar histogram, if given, are changed a few times only.
    """
    size = len(counts) - 1
    there = np.flatnonzero(counts)
    sequences = counts @ np.arange(size + 1) / size
    rounds = WEIGHT_ROUNDS if weights is None else WEIGHT_ROUNDS // 4
    start = counts / counts.sum() if weights is None else np.where(counts > 0, weights, 0)
    weights = np.where(counts > 0, np.maximum(start, 1e-30), 0)
    weights[0] = _FREE_TOKEN
    for left in range(rounds, -1, -1):
        weights = _normalised(weights)
        worth = _worth(weights)
        while worth[size] < _LEAST_WORTH:  # no full configuration: tokens must stay free
            weights[0] *= 10
            weights = _normalised(weights)
            worth = _worth(weights)
        if left:
            often = weights[there] * np.convolve(worth, worth)[size - there] / worth[size]
            weights[there] *= np.clip(np.sqrt(counts[there] / np.maximum(sequences * often, 1e-300)), 0.1, 10)
    return weights, worth


def _draw(weights: np.ndarray, worth: np.ndarray, number: int, chance: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Some configurations drawn by their worth: the number of each and one of its lengths in every row."""
    size = len(weights) - 1
    steps = weights.copy()
    steps[0] = 0
    steps[1] += weights[0]
    waiting: list[list[int]] = [[] for _ in range(size + 1)]
    waiting[size] = list(range(number))
    owners, lengths = [], []
    for room in range(size, 0, -1):
        if waiting[room]:
            share = np.cumsum(steps[1 : room + 1] * worth[room - 1 :: -1] if room > 1 else steps[1:2])
            taken = 1 + np.minimum(np.searchsorted(share, chance.random(len(waiting[room])) * share[-1], "right"), room - 1)
            for owner, length in zip(waiting[room], taken.tolist()):
                waiting[room - length].append(owner)
                if length > 1 or chance.random() * steps[1] >= weights[0]:
                    owners.append(owner)
                    lengths.append(length)
    return np.array(owners, np.int64), np.array(lengths, np.int64)


def _best_fit(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """Sequences and how often each is used: the longest pieces first, each where it leaves the least room.

    Pieces of one length and sequences of one content are placed together.
    """
    size = len(counts) - 1
    rooms: list[int] = []  # sorted; in the same order as the sequences
    sequences: list[tuple[int, list[int]]] = []

    def keep(times: int, content: list[int], room: int) -> None:
        if times:
            at = bisect_left(rooms, room)
            rooms.insert(at, room)
            sequences.insert(at, (times, content))

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room, (times, content) = rooms.pop(at), sequences.pop(at)
                used = min(times, left)
                keep(times - used, content, room)
                keep(used, [*content, length], room - length)
                left -= used
            else:
                together = min(size // length, left)
                keep(left // together, [length] * together, size - together * length)
                left %= together
    return sequences


def plan_sequences(counts: np.ndarray) -> Plan:
    """Sequences of ``len(counts) - 1`` tokens that hold exactly ``counts[n]`` pieces of ``n`` tokens, each ``n`` above 0."""
    size = len(counts) - 1
    left, chance = counts.astype(np.int64), np.random.default_rng(0)
    times, sizes, lengths, weights = [], [], [], None
    each = max(1, int(left @ np.arange(size + 1)) // size // DRAWN)
    for _ in range(SOLUTIONS):
        sequences = int(left @ np.arange(size + 1)) // size
        if sequences < REST:
            break
        weights, worth = solve(left, weights)
        number = min(sequences, DRAWN)
        owner, length = _draw(weights, worth, number, chance)
        open_ = np.bincount(owner, length, number) >= size - size // MOST_FREE
        used = np.zeros(number, bool)
        while True:
            # Pieces are taken in the order of the configurations; one that finds too few isn't used yet.
            own, piece = owner[open_[owner]], length[open_[owner]]
            order = np.lexsort((own, piece))
            rank = np.arange(len(order)) - np.searchsorted(piece[order], piece[order])
            fits = open_.copy()
            fits[own[order][(rank + 1) * each > left[piece[order]]]] = False
            if not fits.any():
                break
            left -= each * np.bincount(length[fits[owner]], minlength=size + 1)
            used |= fits
            open_ &= ~fits
        if used.any():
            owner, length = owner[used[owner]], length[used[owner]]
            order = np.lexsort((length, owner))
            sizes.append(np.unique(owner, return_counts=True)[1])
            lengths.append(length[order])
            times.append(np.full(len(sizes[-1]), each))
        if 2 * used.sum() < number:
            each = max(1, each // 2)
    rest = _best_fit(left)
    sizes.append(np.array([len(content) for _, content in rest], np.int64))
    lengths.append(np.array([n for _, content in rest for n in content], np.int64))
    times.append(np.array([t for t, _ in rest], np.int64))
    return Plan(np.concatenate(times), np.concatenate([[0], np.cumsum(np.concatenate(sizes))]), np.concatenate(lengths))


def _slots(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where pieces go: sorted ``keys`` of length and rank from which a slot holds, its pieces in each sequence, its first sequence and offset."""
    plan = plan_sequences(counts)
    owner = np.repeat(np.arange(len(plan.times)), np.diff(plan.starts))
    first = np.cumsum(plan.times) - plan.times
    before = np.cumsum(plan.lengths) - plan.lengths
    offset = before - before[plan.starts[:-1]][owner] if len(owner) else before
    # Equal lengths of one configuration are one slot with several pieces side by side.
    order = np.lexsort((offset, owner, plan.lengths))
    length, owner, offset = plan.lengths[order], owner[order], offset[order]
    new = np.flatnonzero(np.diff(length, prepend=-1).astype(bool) | np.diff(owner, prepend=-1).astype(bool))
    pieces = np.diff(np.append(new, len(order)))
    length, owner, offset = length[new], owner[new], offset[new]
    held = pieces * plan.times[owner]
    rank = np.cumsum(held) - held
    rank -= rank[np.searchsorted(length, length)]
    return length * _KEY + rank, pieces, first[owner], offset


def _pieces(documents: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Documents cut into pieces of at most ``size`` tokens, with the ``rank`` of each among those of its length in its ``part``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for doc_id, ids, tokens in token_batches(batches, tokenizer, end_id):
            number = -(-tokens // size)
            owner = np.repeat(np.arange(len(tokens)), number)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
            length = np.minimum(tokens[owner] - piece * size, size)
            order = np.argsort(length, kind="stable")
            rank = np.empty(len(owner), np.int64)
            rank[order] = np.arange(len(owner)) - np.searchsorted(length[order], length[order]) + seen[length[order]]
            seen += np.bincount(length, minlength=size + 1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": doc_id.take(pa.array(owner)),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(piece * size, pa.int64()),
                "length": pa.array(length, pa.int64()),
                "ids": binary_column(ids, length),
                "part": pa.array(np.full(len(owner), part), pa.int64()),
                "rank": pa.array(rank, pa.int64()),
            })

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids binary, part long, rank long")


def pack_whole(documents: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_LENGTH, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Documents in as few sequences of at most ``size`` tokens as the search finds; only longer documents are cut.

    Returns ``doc_id, piece, start, length, ids, sequence_id, offset``: ``start`` is
    the piece's place in its document, ``offset`` that in its sequence, without
    gaps from 0, ``ids`` the token ids as little-endian 32-bit numbers, the last of
    a document being ``end_id``.  NULL and empty texts are one piece that holds it
    alone; repeated rows are packed like others; no documents give no rows.
    ``tokenizer`` is as in ``packing.pack``.
    """
    pieces = saved(_pieces(documents, tokenizer or default_tokenizer(), size, end_id), "pieces")
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    # The histogram has at most `size` rows, and the plan made from it a bounded number of configurations.
    histogram = np.zeros(size + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():
        histogram[row.length] = row.pieces
    keys, together, first, offset = _slots(histogram)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = length.to_numpy() * _KEY + rank.to_numpy()
        slot = np.searchsorted(keys, key, "right") - 1
        sequence, beside = np.divmod(key - keys[slot], together[slot])
        return pd.DataFrame({"sequence_id": first[slot] + sequence, "offset": offset[slot] + beside * length.to_numpy()})

    placed = pieces.join(before, ["length", "part"]).withColumn("place", place("length", F.col("rank") + F.col("before")))
    return placed.select("doc_id", "piece", "start", "length", "ids", "place.*")


def packed_whole_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document or piece of a long one lies in the sequences, with a checksum of its ids."""
    pieces = pack_whole(read_table(spark, folder, "documents"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
