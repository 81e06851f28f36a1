"""Full-text search of calls: a positional term index and web-style queries.

Index: one row per kept token of four weighted fields (title A, host B,
summary purpose C, transcript D): ``call_id, field, pos, term``.  Tokens are
lower-cased letter/digit runs, numbered *before* stop words are removed (so
phrases keep their gaps), then reduced to their Snowball stems.
Building it is map-only: no shuffle, whatever the size of the store.

Queries: words are ANDed, ``"..."`` is a phrase, ``or`` separates
alternatives and a leading ``-`` negates a word or phrase.  The query's own
terms are analysed by the same column expressions as the index, so both
sides always agree.  Matching joins the index with the (tiny, broadcast)
query terms and decides each call with one aggregate per call.

Rank: sum of field weights over the hits of non-negated terms, with weights
A 1.0, B 0.4, C 0.2, D 0.1 summed in integer tenths so ties are exact.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from confab.functions.stemming import portuguese_stem

FIELD_WEIGHTS_TENTHS = {"A": 10, "B": 4, "C": 2, "D": 1}
FIELD_SOURCES = {
    "A": "title",
    "B": "host_name",
    "C": "summary_data.purpose",
    "D": "transcript_data.transcript_text",
}
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def portuguese_stop_words() -> list[str]:
    """Spark's bundled Portuguese stop-word list."""
    from pyspark.ml.feature import StopWordsRemover

    return StopWordsRemover.loadDefaultStopWords("portuguese")


@F.arrow_udf(StringType())
def stem(tokens: pa.Array) -> pa.Array:
    """The Portuguese stem of each token; those that occur several times in a batch are looked at once."""
    coded = tokens.dictionary_encode()
    return pa.array([portuguese_stem(token) for token in coded.dictionary.to_pylist()], pa.string()).take(coded.indices)


def kept_tokens(text: Column, stop_words: list[str]) -> Column:
    """Array of ``(pos, tok)``: lower-cased tokens, numbered before stop words are removed."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    return F.filter(F.transform(tokens, lambda tok, i: F.struct(i.alias("pos"), tok.alias("tok"))), lambda x: ~x["tok"].isin(stop_words))


def field_terms(calls: DataFrame) -> DataFrame:
    """``call_id, field, words, pos, term`` of every call and field; ``words`` is the field's number of kept tokens.

    Tokens become rows before they are stemmed, so a Python worker holds a batch of
    single words at a time, however long the texts are.
    """
    stops = portuguese_stop_words()
    per_field = [F.struct(F.lit(f).alias("field"), kept_tokens(F.col(src), stops).alias("tokens")) for f, src in FIELD_SOURCES.items()]
    fields = calls.select(F.col("id").alias("call_id"), F.explode(F.array(*per_field)).alias("f"))
    fields = fields.select("call_id", "f.field", F.size("f.tokens").alias("words"), "f.tokens")
    tokens = fields.select("call_id", "field", "words", F.explode("tokens").alias("t"))
    return tokens.select("call_id", "field", "words", F.col("t.pos").cast("int").alias("pos"), stem("t.tok").alias("term"))


def build_search_index(calls: DataFrame, only_terms: list[str] | None = None) -> DataFrame:
    """Positional index rows ``call_id, field, pos, term`` of every call, any status.

    ``only_terms`` keeps just those terms; a one-off search uses it to avoid
    materialising the full index.
    """
    rows = field_terms(calls).select("call_id", "field", "pos", "term")
    return rows if only_terms is None else rows.where(F.col("term").isin(only_terms))


# --------------------------------------------------------------------------- queries


@dataclass
class Clause:
    text: str
    negated: bool


@dataclass
class Query:
    groups: list[list[Clause]] = field(default_factory=list)


_CLAUSE = re.compile(r'(-?)"([^"]*)"?|(\S+)')


def parse_query(query: str) -> Query:
    """Split a web-style query into OR-groups of ANDed, possibly negated, words and phrases."""
    groups: list[list[Clause]] = [[]]
    for m in _CLAUSE.finditer(query or ""):
        if m.group(3) is not None:
            word = m.group(3)
            if word.lower() == "or":
                if groups[-1]:
                    groups.append([])
                continue
            negated = word.startswith("-") and len(word) > 1
            groups[-1].append(Clause(word[1:] if negated else word, negated))
        else:
            groups[-1].append(Clause(m.group(2), m.group(1) == "-"))
    return Query([g for g in groups if g])


_ANALYSED: dict[tuple, list[tuple]] = {}


def query_terms(spark: SparkSession, query: Query) -> list[tuple]:
    """The analysed terms of each clause: ``(group_id, clause_id, negated, offset, term, n_terms)``.

    Clause texts are analysed by the same column expressions as the index and
    collected; the result is bounded by the length of the query string and is
    remembered per query, since the analysis depends on the text alone.
    """
    rows = [(gi, ci, c.negated, c.text) for gi, g in enumerate(query.groups) for ci, c in enumerate(g)]
    if not rows:
        return []
    key = tuple(rows)
    if key in _ANALYSED:
        return _ANALYSED[key]
    clauses = spark.createDataFrame(rows, "group_id int, clause_id int, negated boolean, text string")
    stops = portuguese_stop_words()
    analysed = clauses.select("group_id", "clause_id", "negated", F.explode(kept_tokens(F.col("text"), stops)).alias("t"))
    of_clause: dict[tuple, list] = {}
    for r in analysed.select("group_id", "clause_id", "negated", "t.pos", stem("t.tok").alias("term")).collect():
        of_clause.setdefault((r.group_id, r.clause_id, r.negated), []).append(r)
    out = []
    for clause, found in of_clause.items():
        first = min(x.pos for x in found)
        out += [(*clause, x.pos - first, x.term, len(found)) for x in found]
    _ANALYSED[key] = out
    return out


QUERY_TERMS_SCHEMA = "group_id int, clause_id int, negated boolean, offset int, term string, n_terms int"


def analysed_query_terms(spark: SparkSession, query: str) -> list[str]:
    """The distinct analysed terms of a query string."""
    return sorted({t[4] for t in query_terms(spark, parse_query(query))})


def query_index(calls: DataFrame, query: str) -> DataFrame:
    """Index rows of just the terms ``query`` uses, built on the fly when no stored index exists."""
    return build_search_index(calls, only_terms=analysed_query_terms(calls.sparkSession, query))


def _weight(field_col: Column) -> Column:
    expr = None
    for f, w in FIELD_WEIGHTS_TENTHS.items():
        expr = F.when(field_col == f, F.lit(w)) if expr is None else expr.when(field_col == f, F.lit(w))
    return expr.otherwise(F.lit(0))


def match_calls(calls: DataFrame, index: DataFrame, query: str) -> DataFrame:
    """Calls (any status) whose terms satisfy ``query``: ``call_id, rank``.

    A clause (word or phrase) holds for a call when, in one field, its terms
    occur at the query's relative offsets.  A group holds when all its plain
    clauses hold and none of its negated ones; a call matches when any group
    holds.  A group of only negated clauses starts from all calls.  The index
    is filtered to the query's terms (pushed to the scan) and joined with the
    broadcast query terms, then two aggregations decide clauses and calls.
    """
    spark = calls.sparkSession
    parsed = parse_query(query)
    ids = calls.select(F.col("id").alias("call_id"))
    if not parsed.groups:
        return ids.limit(0).withColumn("rank", F.lit(0.0))
    terms = query_terms(spark, parsed)
    # A clause of stop words alone has no terms and asks for nothing.
    with_terms = {(t[0], t[1]) for t in terms}
    groups = {gi: {ci: c for ci, c in enumerate(g) if (gi, ci) in with_terms} for gi, g in enumerate(parsed.groups)}
    groups = {gi: g for gi, g in groups.items() if g}
    if not groups:
        return ids.limit(0).withColumn("rank", F.lit(0.0))
    wanted = sorted({t[4] for t in terms})
    qt = spark.createDataFrame(terms, QUERY_TERMS_SCHEMA)
    hits = index.filter(F.col("term").isin(wanted)).join(F.broadcast(qt), "term")
    per_start = (
        hits.withColumn("start", F.col("pos") - F.col("offset"))
        .groupBy("call_id", "group_id", "clause_id", "field", "start")
        .agg(
            F.count_distinct("offset").alias("found"),
            F.first("n_terms").alias("n_terms"),
            F.sum(F.when(~F.col("negated"), _weight(F.col("field"))).otherwise(F.lit(0))).alias("tenths"),
        )
    )
    held = F.when(F.col("found") == F.col("n_terms"), F.concat_ws(":", "group_id", "clause_id"))
    per_call = per_start.groupBy("call_id").agg(
        F.collect_set(held).alias("held"), F.sum("tenths").alias("tenths")
    )
    only_negated = any(all(c.negated for c in g.values()) for g in groups.values())
    base = ids.join(per_call, "call_id", "left") if only_negated else per_call
    have = F.coalesce(F.col("held"), F.array().cast("array<string>"))
    matched = F.lit(False)
    for gi, g in groups.items():
        cond = F.lit(True)
        for ci, c in g.items():
            present = F.array_contains(have, f"{gi}:{ci}")
            cond = cond & (~present if c.negated else present)
        matched = matched | cond
    return base.filter(matched).select("call_id", (F.coalesce("tenths", F.lit(0)) / 10.0).alias("rank"))


def search_calls(calls: DataFrame, index: DataFrame, query: str, limit: int = 20) -> DataFrame:
    """Matching calls with their rank, best first, then newest, then id; at most ``limit`` rows."""
    found = match_calls(calls, index, query)
    rows = calls.select("id", "title", "call_date", "host_name", "company_domain", "status")
    return (
        found.join(rows.withColumnRenamed("id", "call_id"), "call_id")
        .select(F.col("call_id").alias("id"), "title", "call_date", "host_name", "company_domain", "status", "rank")
        .orderBy(F.desc("rank"), F.desc("call_date"), F.asc("id"))
        .limit(limit)
    )
