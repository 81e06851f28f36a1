"""Finding benchmark items inside training documents, also edited ones.

Rare n-grams, those that few items have, are seeds: where a document has one, it
is compared with these items.  An edited copy may keep nothing but a phrase that
many items share.  Such a common n-gram therefore leads to the items of which
enough words are around it, counted for all items at once, and to no others.  What
is found either way is aligned with the item (Smith-Waterman), and the alignment's
score decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confab.llm import words
from confab.llm.tables import read_table

SEED_WORDS = 3
#: An n-gram that more items have is common.  It changes the time a search takes, not its result.
RARE_ITEMS = 8
MIN_SCORE = 0.5
#: Items searched for in one pass over the documents; they are sent to every task.
BLOCK_ITEMS = 5000


def align(document: np.ndarray, item: np.ndarray) -> tuple[float, int]:
    """Best local alignment of two word sequences: its score and where it ends in the document.

    A match counts 1, a replaced, missing or added word -0.5; 1.0 is the whole
    item without a change.
    """
    steps = np.arange(len(document) + 1) * 0.5
    row = np.zeros(len(document) + 1)
    best, end = 0.0, 0
    for word in item:
        new = np.maximum(row - 0.5, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(document == word, 1.0, -0.5))
        row = np.maximum.accumulate(new + steps) - steps
        at = int(row.argmax())
        if row[at] > best:
            best, end = float(row[at]), at
    return best / max(len(item), 1), end


class Items:
    """Word sequences of benchmark items and the n-grams they consist of."""

    def __init__(self, rows: list[tuple[int, str]]):
        pieces = words.split(pa.array([text for _, text in rows], pa.string()), lower=True)
        self.ids = [item_id for item_id, _ in rows]
        self.words = [pieces.hashes[a:b] for a, b in zip(pieces.bounds, pieces.bounds[1:])]
        start, owner = words.window_owner(pieces.bounds, SEED_WORDS)
        self.owner, self.place = owner, start - pieces.bounds[:-1][owner]
        self.grams, gram = np.unique(words.windows(pieces.hashes, SEED_WORDS)[start], return_inverse=True)
        self.sorted_words = [np.sort(item) for item in self.words]
        # Where each n-gram occurs: those of number g are order[bounds[g]:bounds[g + 1]].
        self.order = np.argsort(gram, kind="stable")
        self.bounds = np.searchsorted(gram[self.order], np.arange(len(self.grams) + 1))
        self.sizes = np.diff(pieces.bounds)
        # Which items have a word: those of word w are word_items[word_bounds[w]:word_bounds[w + 1]].
        distinct = [np.unique(item) for item in self.words]
        known = np.concatenate([*distinct, np.zeros(0, np.uint64)])
        by_word = np.argsort(known, kind="stable")
        self.word_items = np.repeat(np.arange(len(distinct)), [len(item) for item in distinct])[by_word]
        self.known_words, first = np.unique(known[by_word], return_index=True)
        self.word_bounds = np.append(first, len(known))

    def words_within(self, window: np.ndarray) -> np.ndarray:
        """For every item, how many words of the window it has."""
        values, times = np.unique(window, return_counts=True)
        at = np.minimum(np.searchsorted(self.known_words, values), len(self.known_words) - 1)
        hit = self.known_words[at] == values
        at, times = at[hit], times[hit]
        counts = self.word_bounds[at + 1] - self.word_bounds[at]
        place = np.arange(counts.sum()) + np.repeat(self.word_bounds[at] - np.cumsum(counts) + counts, counts)
        return np.bincount(self.word_items[place], np.repeat(times, counts), len(self.words))

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the values are n-grams of an item, and of what number."""
        at = np.minimum(np.searchsorted(self.grams, grams), max(len(self.grams) - 1, 0))
        hit = np.flatnonzero(self.grams[at] == grams) if len(self.grams) else np.zeros(0, int)
        return hit, at[hit]


def _document_grams(column: pa.Array) -> tuple[words.Pieces, np.ndarray, np.ndarray, np.ndarray]:
    pieces = words.split(column, lower=True)
    start, owner = words.window_owner(pieces.bounds, SEED_WORDS)
    return pieces, start, owner, words.windows(pieces.hashes, SEED_WORDS)[start] if len(start) else np.zeros(0, np.uint64)


class Finder:
    """Searches texts for the items of one block."""

    def __init__(self, items: Items, min_score: float):
        self.items, self.min_score = items, min_score

    def _can_match(self, window: np.ndarray, item: int) -> bool:
        """Whether the words of the item in the window would reach the score if all of them matched."""
        known = self.items.sorted_words[item]
        at = np.minimum(np.searchsorted(known, window), len(known) - 1)
        return np.count_nonzero(known[at] == window) / len(known) >= self.min_score

    def _near(self, seeds: np.ndarray, pieces: words.Pieces, text: int, word: int) -> np.ndarray:
        """Those seeds of a common n-gram whose items have enough words around its place in the text."""
        sizes = self.items.sizes[self.items.owner[seeds]]
        reach = 5 * int(sizes.max()) // 2 + 2  # no item is aligned with words farther away
        low, high = max(pieces.bounds[text], word - reach), min(pieces.bounds[text + 1], word + reach)
        counts = self.items.words_within(pieces.hashes[low:high])
        return seeds[counts[self.items.owner[seeds]] / sizes >= self.min_score]

    def find(self, column: pa.Array) -> Iterator[tuple[int, int, float, int, int]]:
        """Text, item, score and the range of words, for the best place of an item in a text."""
        pieces, start, owner, grams = _document_grams(column)
        hit, number = self.items.find(grams)
        places = defaultdict(set)
        for text, word, gram in zip(owner[hit].tolist(), start[hit].tolist(), number.tolist()):
            seeds = self.items.order[self.items.bounds[gram] : self.items.bounds[gram + 1]]
            if len(seeds) > RARE_ITEMS:
                seeds = self._near(seeds, pieces, text, word)
            for item, place in zip(self.items.owner[seeds].tolist(), self.items.place[seeds].tolist()):
                # Seeds of one copy lie close to one diagonal and are aligned once.
                size = len(self.items.words[item])
                places[text, item].add((word - place) // size * size)
        for (text, item), found in places.items():
            goal = self.items.words[item]
            first, last = pieces.bounds[text], pieces.bounds[text + 1]
            best = (0.0, 0, 0)
            for at in found:
                low, high = max(first, at - len(goal) // 2), min(last, at + 5 * len(goal) // 2 + 1)
                if not self._can_match(pieces.hashes[low:high], item):
                    continue
                score, end = align(pieces.hashes[low:high], goal)
                if score > best[0]:
                    best = (score, low, low + end)
            if best[0] >= self.min_score:
                back = align(pieces.hashes[best[1] : best[2]][::-1], goal[::-1])[1]
                yield text, item, best[0], int(best[2] - back - first), int(best[2] - first)


def _finders(benchmark: DataFrame, min_score: float) -> Iterator[Finder]:
    benchmark = benchmark.where("text is not null").select("item_id", "text").distinct()
    blocks = -(-benchmark.count() // BLOCK_ITEMS)
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = Items([(r["item_id"], r["text"]) for r in rows.collect()])
        yield Finder(items, min_score)


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Documents that contain a benchmark item: ``doc_id, item_id, score, first_word, last_word``.

    ``score`` is the aligned share of the item less the changes; the words from
    ``first_word`` to before ``last_word`` are the copy.  A copy is found if three
    neighbouring words of it are unchanged.  Items of fewer than three words, NULL
    items and texts match nothing.  Benchmarks of any size are
    searched in blocks, each in its own pass over all documents.
    """
    ids = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {ids}, item_id long, score double, first_word long, last_word long"

    def search(finder: Finder):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in words.slices(batches):
                found = [(batch["doc_id"][t].as_py(), finder.items.ids[i], *rest) for t, i, *rest in finder.find(batch["text"])]
                if found:
                    yield pa.RecordBatch.from_pydict({
                        name: pa.array(column, batch.schema.field("doc_id").type if name == "doc_id" else pa.float64() if name == "score" else pa.int64())
                        for name, column in zip(("doc_id", "item_id", "score", "first_word", "last_word"), zip(*found), strict=True)
                    })

        return run

    result = documents.sparkSession.createDataFrame([], schema)
    for finder in _finders(benchmark, min_score):
        result = result.unionAll(documents.select("doc_id", "text").mapInArrow(search(finder), schema))
    return result


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents, all columns, without those that contain a benchmark item."""

    def keep(finder: Finder):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in words.slices(batches):
                clean = np.ones(batch.num_rows, bool)
                clean[[text for text, *_ in finder.find(batch["text"])]] = False
                yield batch.filter(pa.array(clean))

        return run

    result = documents
    for finder in _finders(benchmark, min_score):
        result = result.mapInArrow(keep(finder), documents.schema)
    return result


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds an item of the benchmark table, with the item and its place."""
    return find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
