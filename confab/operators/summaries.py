"""Summaries of calls from their own transcripts.

A transcript is one row, so summarising is map-only.  Sentences are ranked by a
random walk over the words that they share: a sentence matters if it shares rare
words with others that matter.  Topics are the stretches between points where
neighbouring sentences have the fewest words in common.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confab.functions.paths import call_id_from_path
from confab.operators.search import portuguese_stop_words
from confab.operators.speakers import map_speakers

TAKEAWAYS = 5
STEPS = 5
POINTS = 3
TITLE_WORDS = 3
#: Sentences on each side of a possible topic change that are compared.
BLOCK = 6
#: Words by which people commit themselves to something.
STEP_WORDS = [
    "vou", "vamos", "iremos", "fico de", "ficou de", "combinado", "enviar", "envio", "mandar", "agendar", "marcar",
    "preparar", "próximo passo", "próxima semana", "amanhã", "até segunda", "até sexta",
]
_STEP = re.compile(rf"\b({'|'.join(STEP_WORDS)})\b", re.IGNORECASE)
_SENTENCE = re.compile(r"[^.!?…]+[.!?…]*")
_WORD = re.compile(r"[^\W\d_]{3,}")


def _sentences(utterances: list[dict], stop_words: frozenset[str]) -> list[tuple[str | None, str, list[str]]]:
    """Speaker, text and content words of every sentence that has such words."""
    found = []
    for utterance in utterances:
        for text in _SENTENCE.findall(utterance["text"] or ""):
            words = [w for w in _WORD.findall(text.lower()) if w not in stop_words]
            if words:
                found.append((utterance["speaker"], text.strip(), words))
    return found


def rank_sentences(words: list[list[str]], damping: float = 0.85, rounds: int = 30) -> np.ndarray:
    """Weight of every sentence in a random walk that moves between sentences along shared words."""
    numbers: dict[str, int] = {}
    column = np.array([numbers.setdefault(w, len(numbers)) for own in words for w in own])
    row = np.repeat(np.arange(len(words)), [len(own) for own in words])
    pairs, count = np.unique(np.stack([row, column]), axis=1, return_counts=True)
    row, column = pairs
    weight = count * np.log((1 + len(words)) / np.bincount(column))[column]
    norm = np.sqrt(np.bincount(row, weight**2, len(words)))[row]
    weight = np.divide(weight, norm, out=np.zeros_like(weight), where=norm > 0)

    def spread(values: np.ndarray) -> np.ndarray:
        """Similarity of all sentences times the values, without a table of all pairs."""
        return np.bincount(row, weight * np.bincount(column, weight * values[row], len(numbers))[column], len(words))

    degree = np.maximum(spread(np.ones(len(words))), 1e-12)
    rank = np.full(len(words), 1 / len(words))
    for _ in range(rounds):
        rank = (1 - damping) / len(words) + damping * spread(rank / degree)
    return rank


def topic_starts(words: list[list[str]], block: int = BLOCK) -> list[int]:
    """First sentences of topics: where cohesion dips clearly below the peaks on both sides."""
    cohesion = []
    for gap in range(1, len(words)):
        left = Counter(w for own in words[max(0, gap - block) : gap] for w in own)
        right = Counter(w for own in words[gap : gap + block] for w in own)
        shared = sum(n * right[w] for w, n in left.items())
        cohesion.append(shared / np.sqrt(sum(n * n for n in left.values()) * sum(n * n for n in right.values())))
    if len(words) < 2 * block:
        return [0]
    depth = np.zeros(len(cohesion))
    for side in (slice(None), slice(None, None, -1)):
        peak = climbing = 0.0
        for i in range(len(cohesion))[side]:
            # The peak is the highest point reached by climbing away from the gap without a new dip.
            peak = max(cohesion[i], peak if cohesion[i] <= climbing else 0.0)
            climbing = cohesion[i]
            depth[i] += peak - cohesion[i]
    limit = depth.mean() + depth.std() / 2
    starts = [0]
    for i in np.argsort(-depth, kind="stable").tolist():
        if depth[i] > limit and all(abs(i + 1 - s) >= block for s in [*starts, len(words)]):
            starts.append(i + 1)
    return sorted(starts)


def _best(rank: np.ndarray, texts: list[str], among: list[int], number: int) -> list[str]:
    """The highest ranked of some sentences, each text once, in the order in which they were said."""
    chosen: dict[str, int] = {}
    for i in sorted(among, key=lambda i: (-rank[i], i)):
        if len(chosen) < number:
            chosen.setdefault(texts[i], i)
    return sorted(chosen, key=chosen.__getitem__)


def summarize(utterances: list[dict], stop_words: frozenset[str]) -> dict | None:
    """Purpose, takeaways, topics and next steps of one transcript; None if nothing was said."""
    sentences = _sentences(utterances, stop_words)
    if not sentences:
        return None
    speakers, texts, words = map(list, zip(*sentences))
    rank = rank_sentences(words)
    starts = topic_starts(words)
    parts = [range(a, b) for a, b in zip(starts, [*starts[1:], len(texts)])]
    within = [Counter(w for i in part for w in words[i]) for part in parts]
    spread = Counter(w for counts in within for w in counts)
    topics = []
    for part, counts in zip(parts, within):
        telling = sorted(counts, key=lambda w: (-counts[w] * np.log(1 + len(parts) / spread[w]), w))[:TITLE_WORDS]
        topics.append({"title": ", ".join(telling).capitalize(), "points": _best(rank, texts, list(part), POINTS)})
    steps = [i for i, text in enumerate(texts) if _STEP.search(text) and not text.endswith("?")]
    said_by = {texts[i]: speakers[i] for i in reversed(steps)}
    return {
        "purpose": _best(rank, texts, list(range(-(-len(texts) // 4))), 1)[0],
        "key_takeaways": _best(rank, texts, list(range(len(texts))), TAKEAWAYS),
        "topics": topics,
        "steps": [{"speaker": said_by[text], "step": text} for text in _best(rank, texts, steps, STEPS)],
    }


_RESULT = "purpose string, key_takeaways array<string>, topics array<struct<title string, points array<string>>>, steps array<struct<speaker string, step string>>"


def summarize_calls(transcripts: DataFrame, pages: DataFrame) -> DataFrame:
    """``call_id, summary`` of every call in whose transcript something was said.

    The summary has the shape of a call document's, so ``unify_calls`` takes it as
    its ``summaries``.  ``purpose`` is the leading sentence of the first quarter,
    ``next_steps`` are commitments with the name of who made them, from the page's
    cues.  Of several transcripts of a call, the one with the greatest path counts.
    """
    stop_words = frozenset(portuguese_stop_words())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(i, p, summarize(u, stop_words)) for i, p, u in zip(batch["call_id"], batch["path"], batch["said"])]
            yield pd.DataFrame([{"call_id": i, "path": p, **s} for i, p, s in found if s], columns=["call_id", "path", "purpose", "key_takeaways", "topics", "steps"])

    said = F.transform(F.coalesce("utterances", F.array()), lambda u: F.struct(u["speaker"].alias("speaker"), u["text"].alias("text")))
    files = transcripts.select(call_id_from_path(F.col("path")).alias("call_id"), "path", said.alias("said")).where("call_id is not null")
    each = files.mapInPandas(run, f"call_id long, path string, {_RESULT}")
    best = each.groupBy("call_id").agg(F.max_by(F.struct("purpose", "key_takeaways", "topics", "steps"), "path").alias("s"))
    names = map_speakers(transcripts, pages).groupBy("call_id").agg(F.map_from_entries(F.collect_list(F.struct("speaker", "name"))).alias("names"))

    def with_name(step):
        name = F.coalesce(F.try_element_at("names", F.coalesce(step["speaker"], F.lit(""))), F.concat(F.lit("Speaker "), step["speaker"]))
        return F.concat_ws(": ", name, step["step"])

    return best.join(names, "call_id", "left").select(
        "call_id",
        F.struct("s.purpose", "s.key_takeaways", "s.topics", F.transform("s.steps", with_name).alias("next_steps")).alias("summary"),
    )
