"""Packing tokenised documents into sequences of fixed length.

All documents are laid end to end and cut every ``length`` tokens, so only the
last sequence is short.  A first pass tokenises and counts, prefix sums over the
counts of the partitions place every partition in the whole stream, and a second
pass cuts each document where sequences end.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from confab.llm import words
from confab.llm.tables import read_table, saved

SEQUENCE_LENGTH = 4096
END_OF_TEXT = 2
#: Words whose tokens a Python worker remembers; beyond it, it starts anew.
REMEMBERED_WORDS = 1 << 21
#: The tokenizer slows down on longer texts.
_WORDS_AT_ONCE = 200

_LETTER, _DIGIT, _SIGN = 1, 2, 3
#: What each byte is; white space, control characters and parts of longer characters are 0.
_KINDS = np.array([_LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit() else _SIGN if 32 < b < 127 else 0 for b in range(128)] + [0] * 128, np.uint8)


@cache
def _encoder(tokenizer: str) -> WordTokens:
    """One encoder for all tasks of a worker."""
    return WordTokens(tokenizer)


class WordTokens:
    """Token ids of whole texts from the ids of their distinct words.

    The vocabulary's tokenizer drops white space and never joins text across
    it, so a text's ids are those of its words one after the other.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_file(tokenizer)
        names = [re.escape(token.content.encode()) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(names) or rb"(?!)")
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, pieces: words.Pieces, hashes: np.ndarray, first: np.ndarray) -> None:
        """Tokenise the words not yet known; ``hashes`` are distinct and sorted, ``first`` their places."""
        at = np.searchsorted(self.hashes, hashes)
        known = self.hashes[np.minimum(at, len(self.hashes) - 1)] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)
        at, hashes, first = at[~known], hashes[~known], first[~known]
        if len(hashes):
            ids, counts = self._tokens([pieces.data[s:e].tobytes().decode() for s, e in zip(pieces.starts[first].tolist(), pieces.ends[first].tolist())])
            self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(counts) - counts)
            self.hashes, self.counts = np.insert(self.hashes, at, hashes), np.insert(self.counts, at, counts)
            self.ids = np.concatenate([self.ids, ids])

    def _tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some words and how many each has; words of letters go through the tokenizer many at once."""
        alone = [i for i, text in enumerate(texts) if not text.isalpha()]
        together = [i for i, text in enumerate(texts) if text.isalpha()]
        ids, owners = [], []
        groups = [together[i : i + _WORDS_AT_ONCE] for i in range(0, len(together), _WORDS_AT_ONCE)]
        for group, found in zip(groups, self.tokenizer.encode_batch([" ".join([texts[i] for i in group]) for group in groups], add_special_tokens=False)):
            word = np.array(found.word_ids, np.int64)
            if len(word) and word[-1] + 1 == len(group):
                ids.append(np.array(found.ids, np.uint32))
                owners.append(np.array(group, np.int64)[word])
            else:
                alone += group  # lower case has split a word
        for i, found in zip(alone, self.tokenizer.encode_batch_fast([texts[i] for i in alone], add_special_tokens=False)):
            ids.append(np.array(found.ids, np.uint32))
            owners.append(np.full(len(ids[-1]), i))
        owner = np.concatenate(owners)
        return np.concatenate(ids)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(texts))

    def _special_places(self, column: pa.Array) -> list[tuple[int, int]]:
        """Byte ranges of special tokens such as ``<|endoftext|>``, which the tokenizer takes out of a text before all else."""
        data, offsets = words.text_bytes(column)
        found = [match.span() for match in self.special.finditer(data.tobytes())]
        return [(start, end) for start, end in found if offsets[np.searchsorted(offsets, start, "right")] >= end]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and each text's number of ids."""
        pieces = _cut_where_signs_change(words.split_unhashed(column, lower=True), self._special_places(column))
        unique, first, inverse = np.unique(pieces.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED_WORDS:
            self.clear()
        self.learn(pieces, unique, first)
        at = np.searchsorted(self.hashes, unique)[inverse] if len(unique) else np.zeros(0, np.int64)
        counts, starts = self.counts[at], self.starts[at]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], counts)]
        return ids, np.diff(ends[pieces.bounds])


def _cut_where_signs_change(pieces: words.Pieces, special: list[tuple[int, int]]) -> words.Pieces:
    """Cut words between ASCII letters, digits and other signs, where the tokenizer cuts too; fewer distinct words remain.

    An apostrophe stays with the letters after it, which may be an ending such as ``'s``.
    Each ``special`` byte range is one piece.
    """
    data, bounds, starts, ends, _ = pieces
    kind = _KINDS[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (kind[:-1] > 0) & (kind[1:] > 0) & ((kind[:-1] != kind[1:]) | (kind[1:] == _DIGIT)) & ((data[:-1] != ord("'")) | (kind[1:] != _LETTER))
    for start, end in special:
        cut[start : end + 1] = False
        cut[start] = starts[np.searchsorted(starts, start, "right") - 1] != start
        cut[end] = ends[np.searchsorted(ends, end)] != end
    is_start, is_end = cut.copy(), cut
    is_start[starts] = True
    is_end[ends] = True
    new_starts = np.flatnonzero(is_start)
    bounds = np.searchsorted(new_starts, np.append(starts, len(data))[bounds])
    return words.rehash(words.Pieces(data, bounds, new_starts, np.flatnonzero(is_end), pieces.hashes))


def token_batches(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For slices of the rows: ``doc_id``, the token ids of all texts, each closed by ``end_id``, and their numbers."""
    encoder = _encoder(tokenizer)
    for batch in words.slices(batches):
        ids, counts = encoder.encode(batch["text"])
        yield batch["doc_id"], np.insert(ids, np.cumsum(counts), end_id).astype("<u4"), counts + 1


def binary_column(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The ids as binary values, ``counts`` in each."""
    offsets = np.concatenate([[0], np.cumsum(counts) * 4]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenise(documents: DataFrame, tokenizer: str, end_id: int = END_OF_TEXT) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian 32-bit, closed by ``end_id``), ``tokens``, and where the
    document starts in its partition's stream: ``part``, ``part_start``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done = TaskContext.get().partitionId(), 0
        for doc_id, ids, counts in token_batches(batches, tokenizer, end_id):
            ends = np.cumsum(counts)
            yield pa.RecordBatch.from_pydict({
                "doc_id": doc_id,
                "ids": binary_column(ids, counts),
                "tokens": pa.array(counts, pa.int64()),
                "part": pa.array(np.full(len(counts), part), pa.int64()),
                "part_start": pa.array(done + ends - counts, pa.int64()),
            })
            done += int(ends[-1])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary, tokens long, part long, part_start long")


def pack(documents: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE_LENGTH, end_id: int = END_OF_TEXT) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``: ``start``
    is the piece's place in its document, ``offset`` the place in its sequence,
    ``ids`` the token ids as little-endian 32-bit numbers.  NULL and empty texts
    are one piece that holds the end token alone; no documents give no rows.
    ``tokenizer`` is a vocabulary file that keeps words apart, by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or default_tokenizer()
    tokens = saved(tokenise(documents, tokenizer, end_id), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("tokens").alias("total"))
    # One row for each partition of the first pass: small enough for one window and a broadcast.
    before = F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = tokens.join(F.broadcast(totals.select("part", before.alias("before"))), "part").withColumn("at", F.col("before") + F.col("part_start"))
    first = F.floor(F.col("at") / length)
    last = F.floor((F.col("at") + F.col("tokens") - 1) / length)
    pieces = placed.select("doc_id", "ids", "tokens", "at", F.explode(F.sequence(first, last)).alias("sequence_id"))
    start = F.greatest(F.col("sequence_id") * length - F.col("at"), F.lit(0))
    end = F.least((F.col("sequence_id") + 1) * length - F.col("at"), F.col("tokens"))
    return pieces.select(
        "doc_id",
        start.alias("start"),
        (end - start).alias("length"),
        F.substring("ids", (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")).alias("ids"),
        F.col("tokens").alias("doc_tokens"),
        "sequence_id",
        (F.col("at") + start - F.col("sequence_id") * length).alias("offset"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack(read_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
