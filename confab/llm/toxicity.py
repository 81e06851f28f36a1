"""Toxicity scores that see through disguised spelling.

Words written with digits and signs for letters, with spaces or dots between
letters, or with repeated letters are restored before scoring: each disguised
stretch is a lattice of possible letters, and the Viterbi path under a character
model of the corpus is its reading.  Restored texts are scored by the words and
word beginnings that mark toxic texts in a labelled sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confab.llm import words
from confab.llm.tables import fold, read_table, saved

#: Letters that a digit or sign may stand for.
DISGUISES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
_SIGNS = re.escape("".join(DISGUISES))
#: Single letters with the same separator between them, letters and signs in one word, or a letter three times.
_DISGUISED = re.compile(
    rf"(?<!\w)[a-z{_SIGNS}](?P<gap>[ .*_-])[a-z{_SIGNS}](?:(?P=gap)[a-z{_SIGNS}]){{2,}}(?!\w)"
    rf"|(?<![\w{_SIGNS}])(?=[{_SIGNS}]*[a-z])(?=[a-z]*[{_SIGNS}])[a-z{_SIGNS}]{{3,}}(?!\w)"
    r"|(?<!\w)(?=[a-z]*(?P<letter>[a-z])(?P=letter){2})[a-z]+(?!\w)",
    re.IGNORECASE | re.ASCII,
)
_MARK_LENGTHS = (3, 4, 5, 6, 1 << 30)
_LETTERS = 27
_CLASSES = np.zeros(256, np.int32)
_CLASSES[97:123] = np.arange(1, _LETTERS)
_IS_SIGN, _IS_GAP, _IS_BREAK = np.zeros((3, 256), bool)
_IS_SIGN[list("".join(DISGUISES).encode())] = True
_IS_GAP[list(b" .*_-")] = True
_IS_BREAK[list(words.WHITE_SPACE)] = True


def character_model(documents: DataFrame) -> np.ndarray:
    """Log probability of each letter after the two before it, counted over all texts.

    Characters other than a-z, which are counted without regard to case, are one symbol.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_LETTERS**3, np.int64)
        for batch in words.slices(batches):
            data, offsets = words.text_bytes(batch["text"], lower=True)
            if len(data) > 2:
                symbols = _CLASSES[data]
                codes = (symbols[:-2] * _LETTERS + symbols[1:-1]) * _LETTERS + symbols[2:]
                within = np.ones(len(data), bool)
                within[offsets[1:] - 1] = within[offsets[1:] - 2] = False
                total += np.bincount(codes[within[:-2]], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"code": pa.array(found, pa.int64()), "n": pa.array(total[found], pa.int64())})

    counts = np.ones(_LETTERS**3)
    # At most one row for each of the 27 * 27 * 27 codes.
    for row in documents.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).collect():
        counts[row["code"]] += row["n"]
    counts = counts.reshape(_LETTERS, _LETTERS, _LETTERS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def _maybe_disguised(column: pa.Array) -> np.ndarray:
    """Texts with a sign next to a letter, a letter three times, or four letters with one separator between each."""
    data, offsets = words.text_bytes(column, lower=True)
    if len(data) < 7:
        return np.arange(len(column))
    letter, sign, gap = _CLASSES[data] > 0, _IS_SIGN[data], _IS_GAP[data]
    found = np.zeros(len(data), bool)
    found[1:] = (sign[:-1] & letter[1:]) | (letter[:-1] & sign[1:])
    found[2:] |= letter[2:] & (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
    single = ~gap & ~_IS_BREAK[data]
    pair = single[:-1] & gap[1:]
    found[6:] |= pair[:-5] & pair[2:-3] & pair[4:-1] & single[6:]
    return np.unique(np.searchsorted(offsets, np.flatnonzero(found), "right") - 1)


class Restorer:
    """Replaces disguised stretches of a text by their most likely reading."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()
        self.read = lru_cache(1 << 16)(self._read)

    def _read(self, stretch: str) -> str:
        """Viterbi search; a state is the last two symbols, its value the cost and the letters so far."""
        states = {(0, 0): (0.0, "")}
        for char in stretch.lower():
            moves: dict[tuple[int, int], tuple[float, str]] = {}
            letters = char if "a" <= char <= "z" else DISGUISES.get(char, "")
            for (a, b), (cost, text) in states.items():
                steps = [(cost - self.model[a][b][ord(x) - 96] + (0 if x == char else 1.0), (b, ord(x) - 96), text + x) for x in letters]
                if not letters or letters != char:
                    steps.append((cost + (6.0 if letters else 0.0), (a, b), text))
                elif text.endswith(char):
                    steps.append((cost + 2.0, (a, b), text))
                for total, state, restored in steps:
                    if state not in moves or total < moves[state][0]:
                        moves[state] = (total, restored)
            states = moves
        return min((cost - self.model[a][b][0], text) for (a, b), (cost, text) in states.items())[1]

    def restore(self, text: str | None) -> str:
        return _DISGUISED.sub(lambda m: self.read(m[0]), text or "")

    def restore_all(self, column: pa.Array) -> pa.Array:
        """The texts with their disguised stretches restored; most have none and are left as they are."""
        rows = set(_maybe_disguised(column).tolist())
        if not rows:
            return column
        return pa.array([self.restore(x.as_py()) if i in rows else x.as_py() for i, x in enumerate(column)], pa.string())


class Scorer(NamedTuple):
    """Character model, the weight of each mark (hash of a word or word beginning), and how a text's features make its log odds."""

    model: np.ndarray
    marks: np.ndarray
    weights: np.ndarray
    odds: np.ndarray


def _marks(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every word and of its beginnings, the number of the word, and each word's text; and each text's number of words."""
    pieces = words.split(column, words.WHITE_SPACE + b".,;:!?\"'()", lower=True)
    owner = np.repeat(np.arange(len(column)), np.diff(pieces.bounds))
    found = []
    for length in _MARK_LENGTHS:
        long = np.flatnonzero(pieces.ends - pieces.starts >= min(length, 3))
        cut = np.minimum(pieces.ends, pieces.starts + length)[long]
        found.append((words.rehash(pieces._replace(starts=pieces.starts[long], ends=cut)).hashes, long))
    hashes, word = map(np.concatenate, zip(*found))
    return hashes, word, owner, np.diff(pieces.bounds)


def _features(hashes: np.ndarray, word: np.ndarray, owner: np.ndarray, size: np.ndarray, marks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each text: 1, its strongest mark, the sum over its different marked words, and the logarithm of its length."""
    strongest, total = np.zeros(len(size)), np.zeros(len(size))
    if len(marks) and len(hashes):
        at = np.minimum(np.searchsorted(marks, hashes), len(marks) - 1)
        hit = np.flatnonzero(marks[at] == hashes)
        # A word counts with its strongest beginning, and once in a text.
        order = hit[np.lexsort((-weights[at[hit]], word[hit]))]
        order = order[np.diff(word[order], prepend=-1) > 0]
        text, weight = owner[word[order]], weights[at[order]]
        _, once = np.unique(np.stack([text, at[order]]), axis=1, return_index=True)
        np.maximum.at(strongest, text[once], weight[once])
        np.add.at(total, text[once], weight[once])
    return np.stack([np.ones(len(size)), strongest, total, np.log1p(size)], axis=1)


def _weigh(counts: np.ndarray, toxic: float, clean: float, min_share: float) -> np.ndarray:
    """Log ratio of each mark's share in toxic and in other texts; 0 for rare marks and those that others have as often.

    ``counts`` has a mark's toxic and other texts in each row.
    """
    bad, good = counts.T
    weight = np.log((bad + 0.5) / (toxic + 1)) - np.log((good + 0.5) / (clean + 1))
    return np.where((bad >= max(3, min_share * toxic)) & (weight > 1), weight, 0.0)


def _fit_odds(features: np.ndarray, toxic: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty on all but the offset."""
    odds, penalty = np.zeros(features.shape[1]), np.diag([1e-6, *[0.1] * (features.shape[1] - 1)])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(features @ odds, -30, 30)))
        slope = features.T @ (toxic - p) - penalty @ odds
        odds = odds + np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + penalty, slope)
    return odds


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = 12_000, min_share: float = 0.01, folds: int = 4) -> Scorer | None:
    """Fit a scorer on ``labels`` (``doc_id, toxic``), at most ``sample_rows`` of them by a hash of their id.

    The character model counts all ``documents``.  Marks are weighed on the whole
    sample.  How marks add up to a score, the threshold included, is fitted on texts
    scored with the marks of the other ``folds``, so it allows for marks that a text
    holds by accident.  Without both kinds of label: None.
    """
    model = character_model(documents)
    sample = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("is_toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(folds)).cast("int").alias("part")
    texts = saved(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "is_toxic", part), "labelled-texts")
    totals = np.zeros((folds, 2))
    for row in texts.groupBy("part", "is_toxic").count().collect():
        totals[row["part"], 1 - row["is_toxic"]] += row["count"]
    if not totals.sum(axis=0).all():
        return None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model)
        for batch in words.slices(batches):
            hashes, word, owner, _ = _marks(restorer.restore_all(batch["text"]))
            if len(hashes):
                mark, text = np.unique(np.stack([hashes, owner[word].astype(np.uint64)]), axis=1)
                group = 2 * batch["part"].to_numpy() + 1 - batch["is_toxic"].to_numpy()
                pairs, n = np.unique(np.stack([mark, group[text.astype(np.int64)].astype(np.uint64)]), axis=1, return_counts=True)
                yield pa.RecordBatch.from_pydict({"mark": pa.array(words.signed(pairs[0]), pa.int64()), "fold": pa.array(pairs[1].astype(np.int32)), "n": pa.array(n, pa.int64())})

    by_fold = [F.sum(F.when(F.col("fold") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(2 * folds)]
    bad, good = (sum(F.col(f"n{i}") for i in range(side, 2 * folds, 2)) for side in (0, 1))
    toxic, clean = totals.sum(axis=0).tolist()
    # Few marks of a bounded sample are this much more common in toxic texts.
    marked = texts.mapInArrow(count, "mark long, fold int, n long").groupBy("mark").agg(*by_fold).where((bad >= 3) & (bad * clean > 2 * good * toxic))
    table = marked.toPandas().to_numpy(np.int64)
    marks = table[:, 0].copy().view(np.uint64)
    order = np.argsort(marks)
    marks, counts = marks[order], table[order, 1:].reshape(len(table), folds, 2)
    of_others = np.array([_weigh(counts.sum(axis=1) - counts[:, k], *(totals.sum(axis=0) - totals[k]), min_share) for k in range(folds)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model)
        for batch in words.slices(batches):
            found, fold_of = _marks(restorer.restore_all(batch["text"])), batch["part"].to_numpy()
            features = np.zeros((batch.num_rows, 4))
            for k in np.unique(fold_of).tolist():
                features[fold_of == k] = _features(*found, marks[of_others[k] > 0], of_others[k][of_others[k] > 0])[fold_of == k]
            yield pa.RecordBatch.from_arrays([batch["is_toxic"], *(pa.array(c) for c in features.T)], ["is_toxic", "a", "b", "c", "d"])

    fitted = texts.mapInArrow(score, "is_toxic int, a double, b double, c double, d double").toPandas().to_numpy(float)
    weights = _weigh(counts.sum(axis=1), toxic, clean, min_share)
    return Scorer(model, marks[weights > 0], weights[weights > 0], _fit_odds(fitted[:, 1:], fitted[:, 0]))


def score_toxicity(documents: DataFrame, scorer: Scorer | None) -> DataFrame:
    """``doc_id, score`` for every whole text, from 0 to 1.

    Texts without any mark, NULL and empty ones included, have a low one; without a
    scorer every score is 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(scorer.model) if scorer else None
        for batch in words.slices(batches):
            score = np.zeros(batch.num_rows)
            if scorer:
                features = _features(*_marks(restorer.restore_all(batch["text"])), scorer.marks, scorer.weights)
                score = 1 / (1 + np.exp(-np.clip(features @ scorer.odds, -30, 30)))
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "score": pa.array(score, pa.float64())})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four of five folds; ``held_out`` marks the fifth."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    scored = score_toxicity(documents, train(documents, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
