"""A stored search index: postings in folders by term, and ranks by rarity and length.

``write_index`` deals the terms of all calls into folders by a hash of the term
and keeps how many calls have each term and how long each field is on average.
A search then reads the folders of its own terms only, and never a transcript.
The index shows the calls as they were when it was written; write a new one
after the calls have changed.

Ranks are BM25F: a term counts more if few calls have it, hits count more in
titles than in transcripts and in short fields than in long ones, and each
further hit of a term adds less.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from confab.operators.search import FIELD_WEIGHTS_TENTHS, field_terms, match_calls, parse_query, query_terms

SHARDS = 64
#: How soon further hits of a term stop to add to the rank.
SATURATION = 1.2
#: How much longer fields count less: 0 not at all, 1 in proportion.
LENGTH_SHARE = 0.75

POSTINGS = "call_id bigint, field string, words int, pos int, term string, shard int"
TERMS = "term string, calls bigint, shard int"
TOTALS = "calls bigint, field string, words bigint"


def _shard(term: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(shards)).cast("int")


def write_index(calls: DataFrame, path: str, shards: int = SHARDS) -> "StoredIndex":
    """Write the index of every call, any status, to a new folder.

    Very common terms are spread over several files of their folder.
    """
    spark = calls.sparkSession
    dealt = field_terms(calls).withColumn("shard", _shard(F.col("term"), shards)).hint("rebalance", "shard")
    dealt.sortWithinPartitions("shard", "term", "call_id").write.mode("errorifexists").partitionBy("shard").parquet(f"{path}/postings")
    postings = spark.read.schema(POSTINGS).parquet(f"{path}/postings")
    terms = postings.select("shard", "term", "call_id").distinct().groupBy("shard", "term").agg(F.count("*").alias("calls"))
    terms.hint("rebalance", "shard").sortWithinPartitions("shard", "term").write.partitionBy("shard").parquet(f"{path}/terms")
    totals = postings.groupBy("field").agg(F.count("*").alias("words")).select(F.lit(calls.count()).alias("calls"), "field", "words")
    totals.coalesce(1).write.parquet(f"{path}/totals")
    return StoredIndex(spark, path, shards)


class StoredIndex:
    """An index that ``write_index`` wrote, with the number of shards given there."""

    def __init__(self, spark: SparkSession, path: str, shards: int = SHARDS):
        self.spark, self.path, self.shards = spark, path, shards
        # One row for each of the four fields.
        totals = spark.read.schema(TOTALS).parquet(f"{path}/totals").collect()
        self.calls = max((r.calls for r in totals), default=0)
        self.mean_words = {r.field: r.words / r.calls for r in totals}

    def _of_terms(self, table: str, schema: str, terms: list[str]) -> DataFrame:
        """Rows of some terms; the shards are constants, so other folders aren't listed or read."""
        rows = self.spark.read.schema(schema).parquet(f"{self.path}/{table}")
        wanted = [(F.col("shard") == _shard(F.lit(term), self.shards)) & (F.col("term") == term) for term in terms]
        return rows.where(reduce(Column.__or__, wanted, F.lit(False)))

    def postings(self, terms: list[str]) -> DataFrame:
        """Where the given terms occur: ``call_id, field, words, pos, term``."""
        return self._of_terms("postings", POSTINGS, terms).drop("shard")

    def rarity(self, terms: list[str]) -> dict[str, float]:
        """The weight of each term that some call has: the fewer calls have it, the greater."""
        counts = self._of_terms("terms", TERMS, terms).collect()
        return {r.term: math.log(1 + (self.calls - r.calls + 0.5) / (r.calls + 0.5)) for r in counts}

    def ranks(self, terms: list[str]) -> DataFrame:
        """``call_id, rank`` of all calls that have one of the terms."""
        weights = self.rarity(terms)
        if not weights:
            return self.spark.createDataFrame([], "call_id bigint, rank double")
        hits = self.postings(list(weights)).groupBy("call_id", "term", "field").agg(F.count("*").alias("hits"), F.first("words").alias("words"))
        in_field = reduce(
            lambda rest, field: F.when(
                F.col("field") == field,
                F.col("hits") * FIELD_WEIGHTS_TENTHS[field] / 10 / (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("words") / self.mean_words[field]),
            ).otherwise(rest),
            self.mean_words,
            F.lit(0.0),
        )
        rarity = reduce(lambda rest, term: F.when(F.col("term") == term, weights[term]).otherwise(rest), weights, F.lit(0.0))
        per_term = hits.groupBy("call_id", "term").agg(F.sum(in_field).alias("hits"))
        rank = F.sum(rarity * F.col("hits") * (SATURATION + 1) / (F.col("hits") + SATURATION))
        return per_term.groupBy("call_id").agg(F.round(rank, 6).alias("rank"))

    def search(self, calls: DataFrame, query: str, limit: int = 20) -> DataFrame:
        """The calls that satisfy a web-style query, best first, then newest, then by id.

        Of ``calls`` only the columns shown are read.  A query of negated words
        alone ranks all its calls 0; one without words finds none.
        """
        terms = query_terms(self.spark, parse_query(query))
        found = match_calls(calls, self.postings(sorted({t[4] for t in terms})), query).select("call_id")
        ranked = found.join(self.ranks(sorted({t[4] for t in terms if not t[2]})), "call_id", "left")
        shown = calls.select(F.col("id").alias("call_id"), "title", "call_date", "host_name", "company_domain", "status")
        return (
            ranked.join(shown, "call_id")
            .select(F.col("call_id").alias("id"), "title", "call_date", "host_name", "company_domain", "status", F.coalesce("rank", F.lit(0.0)).alias("rank"))
            .orderBy(F.desc("rank"), F.desc("call_date"), F.asc("id"))
            .limit(limit)
        )
