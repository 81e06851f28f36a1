"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes the documents that the step
before it kept and returns those it keeps, with the same columns; the last one
returns the packed sequences.  ``run`` writes every step's result to the shared
work folder, so a lost executor costs no earlier step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confab.llm import decontamination, language, line_dedup, near_duplicates, packing
from confab.llm.tables import read_table, saved


#: A document of whose text less than this share is its own is a copy, whatever is left of it.
LEAST_OWN_SHARE = 0.2


def keep_known_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is clear; texts without letters and undecided ones go.

    At least one document must have a ``lang``, since languages are learned from these.
    """
    dictionaries = language.train_dictionaries(documents)
    if not dictionaries and not documents.where(F.col("text").rlike(r"\p{L}")).isEmpty():
        raise ValueError("no document has a text and a lang: there is nothing to learn languages from")
    return language.keep_identified(documents, dictionaries)


def remove_shared_lines(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines of earlier ones.

    A document of which little or nothing is left goes: the edited line of a near
    copy isn't a document of its own.
    """
    kept = line_dedup.remove_shared_lines(documents.withColumn("__chars", F.length("text")))
    kept = kept.where(F.col("text").rlike(r"\S") & (F.length("text") >= LEAST_OWN_SHARE * F.col("__chars"))).drop("__chars")
    return kept.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in documents.columns else kept


def keep_one_of_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    kept = near_duplicates.near_duplicate_groups(documents).where("kept").select("doc_id")
    return documents.join(kept, "doc_id", "left_semi")


def remove_benchmark_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents without an item of the ``benchmark`` table."""
    return decontamination.drop_contaminated(documents, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in training sequences, with their token ids."""
    return packing.pack(documents)


STAGES = [
    ("language", keep_known_languages),
    ("shared_lines", remove_shared_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_copies", remove_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = saved(stage(spark, documents, folder), name)
    return documents
