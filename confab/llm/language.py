"""Language identification by compression.

A text is compressed with one zstandard raw-content dictionary per language,
each a sample of text in that language; the dictionary that gives the smallest
output names the language.  Long texts are compressed in short parts, so that
the dictionary counts as much at their end as at their start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confab.llm.tables import fold, read_table

UNKNOWN = "und"
PART_BYTES = 4000
_SAMPLE_TEXTS = 250


def train_dictionaries(labelled: DataFrame, dictionary_bytes: int = 32 << 10) -> dict[str, bytes]:
    """A dictionary for every language of ``labelled`` (columns ``doc_id``, ``text``, ``lang``).

    Each is fitted on a bounded sample: about 250 texts a language, chosen by a
    hash of their id, and from each one a piece at a hashed position, all
    together ``dictionary_bytes`` at most.  Rows without text or language are ignored.
    """
    labelled = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    shares = {lang: min(1.0, _SAMPLE_TEXTS / n) for lang, n in counts.items()}
    length = {lang: math.ceil(dictionary_bytes / min(_SAMPLE_TEXTS, n)) for lang, n in counts.items()}
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]
    size = F.create_map(*(F.lit(x) for pair in length.items() for x in pair))[F.col("lang")]
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), F.greatest(F.length("text") - size, F.lit(0)) + 1)
    pieces = labelled.where(order < share * (1 << 30)).select("lang", order.alias("order"), F.substring("text", start.cast("int") + 1, size).alias("piece"))
    sample: dict[str, list[str]] = {}
    for row in sorted(pieces.collect()):
        sample.setdefault(row["lang"], []).append(row["piece"])
    return {lang: "".join(texts).encode()[-dictionary_bytes:] for lang, texts in sorted(sample.items())}


class Classifier:
    """Compressors of all languages; made once in each task."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages = [lang for lang, raw in dictionaries.items() if len(raw) >= 8]
        self.compressors = []
        for lang in self.languages:
            settings = zstandard.ZstdCompressionParameters(
                window_log=16, hash_log=14, chain_log=14, search_log=3, min_match=4, target_length=16,
                strategy=zstandard.STRATEGY_LAZY2, write_content_size=0, write_checksum=0, write_dict_id=0,
            )
            dictionary = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings))

    def classify(self, text: str | None) -> tuple[str, float, float]:
        """Language, score and relative margin over the second best."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, 0.0
        raw = text.encode()
        parts = [raw[i : i + PART_BYTES] for i in range(0, len(raw), PART_BYTES)]
        sizes = np.array([sum(len(c.compress(part)) for part in parts) for c in self.compressors], float)
        best = int(sizes.argmin())
        if len(sizes) == 1:
            return self.languages[0], 1.0, 1.0
        score = 1 / np.exp(40 * (1 - sizes / sizes[best])).sum()
        return self.languages[best], float(score), float(1 - sizes[best] / np.partition(sizes, 1)[1])


def identify_language(documents: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.002) -> DataFrame:
    """Language of every whole text: ``doc_id, lang_pred, score, accepted``.

    ``score`` runs from 0 to 1 and grows with the margin between the best two
    languages.  ``accepted`` is false where that margin is below ``min_margin``.
    A NULL text, or one without a letter, gives ``und``, score 0, not accepted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(dictionaries)
        for batch in batches:
            found = [classifier.classify(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "lang_pred": pa.array([x[0] for x in found], pa.string()),
                "score": pa.array([x[1] for x in found], pa.float64()),
                "accepted": pa.array([x[0] != UNKNOWN and x[2] >= min_margin for x in found], pa.bool_()),
            })

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, accepted boolean")


def keep_identified(documents: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.002) -> DataFrame:
    """The documents, all columns, whose language ``identify_language`` accepts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(dictionaries)
        for batch in batches:
            found = [classifier.classify(text.as_py()) for text in batch["text"]]
            yield batch.filter(pa.array([x[0] != UNKNOWN and x[2] >= min_margin for x in found], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds; ``held_out`` marks the fourth."""
    documents = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    dictionaries = train_dictionaries(documents.where(~held_out))
    found = identify_language(documents, dictionaries)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
