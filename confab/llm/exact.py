"""Exact deduplication of documents that stays even when one text has very many copies."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from confab.llm.tables import read_table


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def exact_groups(documents: DataFrame, salts: int = 8) -> DataFrame:
    """Group documents with equal normalised text; of each group the largest ``doc_id`` stays.

    Equal texts are first combined inside each task, then by text and salt, then
    over all salts.  Every step groups by the whole text, the digest only places
    it, and a text with very many copies is never gathered in one task.

    Returns every row: ``doc_id, keep_id, group_size, kept, text_sha256``.  NULL and
    empty texts form one group; repeated ids count as rows of their own.
    """
    text = normalised(F.col("text"))
    digest = F.sha2(text, 256)
    rows = documents.select("doc_id", digest.alias("text_sha256"))
    salted = (
        documents.select("doc_id", text.alias("content"), F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
        .groupBy("content", "salt")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("members"))
    )
    groups = (
        salted.groupBy("content")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("members").alias("group_size"))
        .select(F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return rows.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"), "text_sha256"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which document of equal text stays and how many there are."""
    return exact_groups(read_table(spark, folder, "documents"))


EXACT_DUPLICATES_SQL = """
with texts as (
    select doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) as text_sha256
    from documents
)
select doc_id,
       max(doc_id) over same_text as keep_id,
       count(*) over same_text as group_size,
       doc_id = max(doc_id) over same_text as kept,
       text_sha256
from texts
window same_text as (partition by text_sha256)
"""
