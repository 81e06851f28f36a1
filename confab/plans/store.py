"""The call store: Parquet tables in buckets of the call id, published together.

The store holds ``calls``, the five child tables and the search index, each
partitioned by a hash of the call id.  A change reads the buckets of the calls
it concerns, applies plain joins and writes these buckets of every table to new
folders; the other buckets stay as they are.  One small version record then names
the folder of each bucket.  It is written by a Spark job, so it only becomes
visible (its ``part-`` file appears) when that job commits: readers see either
the old or the new state of all tables, never a mix.  A change that stops before
leaves folders that no version names and can simply be repeated.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from confab import schemas
from confab.functions.text import parse_json
from confab.functions.dates import as_date_literal, parse_instant
from confab.operators import documents as docs
from confab.operators.reports import combine_rows
from confab.operators.search import build_search_index
from confab.sources.documents import parse_documents

TABLES = list(schemas.STORE_TABLES)
# Key each table is sorted by inside its files, so Parquet min/max statistics
# let point lookups (calls by id, children by call id, index by term) skip row groups.
SORT_KEYS = {
    "calls": ["id"],
    "call_participants": ["call_id"],
    "call_topics": ["call_id"],
    "call_takeaways": ["call_id"],
    "call_next_steps": ["call_id"],
    "call_questions": ["call_id"],
    "search_index": ["term", "call_id"],
}


CALL_COLUMNS = [f.name for f in schemas.CALLS.fields]
VERSION_SCHEMA = (
    "version bigint, buckets int, tables map<string,struct<schema:string,parts:array<struct<path:string,buckets:array<int>>>>>, "
    "note string, published_at string"
)
#: Enough for stores of some 100 GB; a change rewrites whole buckets, so larger stores want more.
BUCKETS = 16


def _ts(now: str | dt.datetime) -> Column:
    return parse_instant(F.lit(now)) if isinstance(now, str) else F.lit(now)


def name_based_uuid(key: Column, salt: str) -> Column:
    """A UUID-shaped id derived from ``key`` and ``salt``: stable across task retries."""
    h = F.md5(F.concat_ws("|", F.lit(salt), key.cast("string")))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )


def _key(rows: DataFrame) -> str:
    return "call_id" if "call_id" in rows.columns else "id"


class CallStore:
    """A store rooted at a folder every executor can reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._published: dict | None = None

    def latest(self, refresh: bool = False) -> dict:
        """The newest committed version record.

        The store assumes a single writer: the version this object published
        last is returned without reading the records again unless ``refresh``.
        """
        if self._published is None or refresh:
            versions = self.spark.read.schema(VERSION_SCHEMA).json(f"{self.root}/_versions/v*/part-*")
            newest = versions.orderBy(F.desc("version")).first()
            if newest is None:
                raise FileNotFoundError(f"no committed store version under {self.root}")
            self._published = newest.asDict(recursive=True)
        return self._published

    def rows(self, name: str, version: dict | None = None, buckets: list[int] | None = None) -> DataFrame:
        """A table of a version (the latest by default), or only some buckets of it."""
        table = (version or self.latest())["tables"][name]
        schema = StructType.fromJson(json.loads(table["schema"]))
        parts = []
        for part in table["parts"]:
            wanted = [b for b in part["buckets"] if buckets is None or b in buckets]
            if wanted:
                stored = self.spark.read.schema(StructType([*schema.fields, StructField("bucket", IntegerType())])).parquet(part["path"])
                parts.append(stored.where(F.col("bucket").isin(wanted)).drop("bucket"))
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], schema)

    def tables(self, version: dict | None = None) -> dict[str, DataFrame]:
        """The store tables of a version (the latest by default)."""
        return {name: self.rows(name, version) for name in TABLES}

    def table(self, name: str) -> DataFrame:
        return self.rows(name)

    def buckets_of(self, ids: DataFrame, buckets: int | None = None) -> list[int]:
        """The buckets that hold the calls of ``id``; never more than the store has."""
        return sorted(row.bucket for row in ids.select(self._bucket("id", buckets)).distinct().collect())

    def _bucket(self, key: str, buckets: int | None = None) -> Column:
        return F.pmod(F.xxhash64(F.col(key).cast("bigint")), F.lit(buckets or self.latest()["buckets"])).cast("int").alias("bucket")

    def _write(self, name: str, folder: str, rows: DataFrame, buckets: int) -> dict:
        """Write rows below ``folder`` by bucket, large buckets in several files; returns the table's schema and path."""
        path = f"{self.root}/tables/{name}/{folder}"
        dealt = rows.withColumn("bucket", self._bucket(_key(rows), buckets)).hint("rebalance", "bucket")
        dealt.sortWithinPartitions("bucket", *SORT_KEYS.get(name, [])).write.mode("errorifexists").partitionBy("bucket").parquet(path)
        return {"schema": rows.schema.json(), "path": path}

    def _write_all(self, number: int, tables: dict[str, DataFrame], buckets: int) -> dict[str, dict]:
        """Write several tables, some at the same time; an attempt that stops leaves its folder unused."""
        folder = f"v{number:08d}-{uuid.uuid4().hex[:12]}"
        with ThreadPoolExecutor(4) as pool:
            written = {name: pool.submit(self._write, name, folder, rows, buckets) for name, rows in tables.items()}
            return {name: done.result() for name, done in written.items()}

    def publish(self, added: dict[str, DataFrame], note: dict, replaced: DataFrame, base: dict | None = None) -> dict:
        """Publish a version without the rows of the ``replaced`` calls (``id``) in any table and with the ``added`` rows.

        Added rows must belong to replaced calls.  What ``note`` records under
        ``applied`` is carried on to later versions.
        """
        parent = base or self.latest()
        touched = self.buckets_of(replaced)
        gone = replaced.select(F.col("id").alias("_gone")).distinct()
        changed = {}
        for name in {**parent["tables"], **added} if touched else {}:
            new = added.get(name)
            if name in parent["tables"]:
                kept = self.rows(name, parent, touched)
                kept = kept.join(gone, F.col(_key(kept)) == F.col("_gone"), "left_anti")
                new = kept if new is None else kept.unionByName(new.select(*kept.columns))
            changed[name] = new
        tables = dict(parent["tables"])
        for name, written in self._write_all(parent["version"] + 1, changed, parent["buckets"]).items():
            old = tables[name]["parts"] if name in tables else []
            left = [{**part, "buckets": [b for b in part["buckets"] if b not in touched]} for part in old]
            parts = [*(part for part in left if part["buckets"]), {"path": written["path"], "buckets": touched}]
            tables[name] = {"schema": written["schema"], "parts": parts}
        applied = {**json.loads(parent["note"]).get("applied", {}), **note.get("applied", {})}
        return self._write_version(parent["version"] + 1, parent["buckets"], tables, {**note, "applied": applied})

    def append(self, added: dict[str, DataFrame], note: dict) -> dict:
        """Publish a version with more rows in some tables; what they hold already is neither read nor written."""
        parent = self.latest()
        tables, every = dict(parent["tables"]), list(range(parent["buckets"]))
        for name, written in self._write_all(parent["version"] + 1, added, parent["buckets"]).items():
            tables[name] = {**tables[name], "parts": [*tables[name]["parts"], {"path": written["path"], "buckets": every}]}
        applied = json.loads(parent["note"]).get("applied", {})
        return self._write_version(parent["version"] + 1, parent["buckets"], tables, {**note, "applied": applied})

    def _write_version(self, number: int, buckets: int, tables: dict[str, dict], note: dict) -> dict:
        version = {"version": number, "buckets": buckets, "tables": tables, "note": json.dumps(note, sort_keys=True)}
        record = {**version, "published_at": dt.datetime.now(dt.timezone.utc).isoformat()}
        folder = f"{self.root}/_versions/v{number:08d}-{uuid.uuid4().hex[:12]}"
        self.spark.createDataFrame([record], VERSION_SCHEMA).coalesce(1).write.mode("errorifexists").json(folder)
        self._published = version
        return version

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, calls: DataFrame, participants: DataFrame, topics: DataFrame,
        now: str | dt.datetime = "2025-07-01T00:00:00Z", buckets: int = BUCKETS, derive: bool = True,
    ) -> "CallStore":
        """A store with the given calls, participants and topics as version 0.

        The takeaway, next-step and question child tables and the search index
        are derived from the calls, or empty without ``derive``.
        """
        store = cls(spark, root)
        rest = derive_children(calls, now) if derive else {n: spark.createDataFrame([], schemas.STORE_TABLES[n]) for n in TABLES[3:]}
        tables = {"calls": calls, "call_participants": participants, "call_topics": topics, **rest}
        tables = {name: rows.select(*schemas.STORE_TABLES[name].fieldNames()) for name, rows in tables.items()}
        written = store._write_all(0, tables, buckets)
        every = list(range(buckets))
        parts = {name: {"schema": w["schema"], "parts": [{"path": w["path"], "buckets": every}]} for name, w in written.items()}
        store._write_version(0, buckets, parts, {"op": "create"})
        return store


def derive_children(calls: DataFrame, now: str | dt.datetime) -> dict[str, DataFrame]:
    """Takeaway, next-step and question rows and the search index of stored calls."""
    created = _ts(now)
    winners = calls.select(
        "id",
        "summary_data",
        F.try_variant_get(parse_json("raw_data"), "$.questions", schemas.DOCUMENT["questions"].dataType.simpleString()).alias(
            "questions"
        ),
    )
    return {
        "call_takeaways": docs.explode_takeaways(winners).withColumn("created_at", created),
        "call_next_steps": docs.explode_next_steps(winners).withColumn("created_at", created),
        "call_questions": docs.explode_questions(winners).withColumn("created_at", created),
        "search_index": build_search_index(calls),
    }


# ---------------------------------------------------------------------- changes


def upsert_calls(current: DataFrame, winners: DataFrame, now: str | dt.datetime) -> DataFrame:
    """The ``calls`` rows after an upsert: last write wins by id.

    New ids get a fresh uuid and ``created_at = updated_at = now``.  Existing
    ids take every incoming column except ``uuid`` and ``created_at``; when the
    document had no duration key the stored minutes stay (``duration_raw``
    becomes NULL), and without a transcript key the stored transcript stays.
    One full outer join on ``id``; the incoming side is one row per id.
    """
    ts = _ts(now)
    cur = current.select(*[F.col(c).alias(f"c_{c}") for c in CALL_COLUMNS])
    inc = winners.select(
        *[F.col(c).alias(f"i_{c}") for c in docs.CALL_ROW_COLUMNS], F.col("has_duration").alias("i_has_duration"),
        F.col("has_transcript").alias("i_has_transcript"),
    )
    j = cur.join(inc, F.col("c_id") == F.col("i_id"), "full_outer")
    is_new = F.col("c_id").isNull()
    untouched = F.col("i_id").isNull()

    def pick(c: str) -> Column:
        if c == "id":
            return F.coalesce("i_id", "c_id")
        if c == "uuid":
            return F.when(is_new, name_based_uuid(F.col("i_id"), "call")).otherwise(F.col("c_uuid"))
        if c == "created_at":
            return F.when(is_new, ts).otherwise(F.col("c_created_at"))
        if c == "updated_at":
            return F.when(untouched, F.col("c_updated_at")).otherwise(ts)
        incoming = F.col(f"i_{c}")
        if c == "duration_minutes":
            incoming = F.when(F.col("i_has_duration") | is_new, incoming).otherwise(F.col("c_duration_minutes"))
        if c == "transcript_data":
            incoming = F.when(F.col("i_has_transcript") | is_new, incoming).otherwise(F.col("c_transcript_data"))
        return F.when(untouched, F.col(f"c_{c}")).otherwise(incoming)

    return j.select(*[pick(c).alias(c) for c in CALL_COLUMNS])


def child_rows(winners: DataFrame) -> dict[str, DataFrame]:
    return {
        "call_participants": docs.explode_participants(winners),
        "call_topics": docs.explode_topics(winners),
        "call_takeaways": docs.explode_takeaways(winners),
        "call_next_steps": docs.explode_next_steps(winners),
        "call_questions": docs.explode_questions(winners),
    }


def publish_winners(
    store: CallStore,
    base: dict,
    current: DataFrame,
    winners: DataFrame,
    now: str | dt.datetime,
    note: dict,
    extra: dict[str, DataFrame] | None = None,
) -> dict:
    """Upsert the winning documents (one prepared row per id) and replace all rows of their calls.

    ``current`` holds the ``calls`` rows that the documents update; only rows
    of the winners' ids are read from it, computed and written.
    """
    winners.persist()
    changed = upsert_calls(current.join(winners.select("id"), "id", "left_semi"), winners, now).persist()
    added = {"calls": changed, "search_index": build_search_index(changed)}
    for name, rows in child_rows(winners).items():
        added[name] = rows.withColumn("created_at", _ts(now))
    try:
        return store.publish({**added, **(extra or {})}, note, winners.select("id"), base)
    finally:
        changed.unpersist()
        winners.unpersist()


def import_outcomes(documents: DataFrame) -> DataFrame:
    """Per document: ``path, written_at, id, outcome, reason`` (imported or failed)."""
    gate = docs.enforce_constraints(parse_documents(documents))
    return gate.select(
        "path",
        "written_at",
        "id",
        F.when(F.col("accepted"), "imported").otherwise("failed").alias("outcome"),
        "reason",
    )


def import_summary(outcomes: DataFrame, max_errors: int = 10) -> DataFrame:
    """``total, imported, failed`` and at most ``max_errors`` messages, failed documents by path."""
    counts = outcomes.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("outcome") == "imported").alias("imported"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
    )
    first_errors = (
        outcomes.filter(F.col("outcome") == "failed")
        .select("path", F.concat(F.col("path"), F.lit(": "), F.col("reason")).alias("msg"))
        .orderBy("path", "msg")
        .limit(max_errors)
        .agg(F.array_sort(F.collect_list(F.struct("path", "msg"))).alias("e"))
    )
    row = combine_rows(counts, first_errors)
    return row.select(
        "total", "imported", "failed",
        F.coalesce(F.transform("e", lambda x: x["msg"]), F.array().cast("array<string>")).alias("errors"),
    )


def import_documents(store: CallStore, documents: DataFrame, now: str | dt.datetime, quarantine: str | None = None) -> dict:
    """Load a batch of documents into the store and publish every table together.

    Rejected documents are written with their reason to ``quarantine`` when
    given; validation warnings are written next to them.  The parsed
    documents and the winning version per id are kept in memory for the
    duration of the import, so each document is parsed once however many
    tables are rewritten.  Returns the published version record.
    """
    parsed = parse_documents(documents).persist()
    try:
        if quarantine is not None:
            docs.rejected_documents(parsed).write.mode("append").parquet(f"{quarantine}/rejected")
            docs.validate_calls(parsed).filter(F.size("warnings") > 0).write.mode("append").parquet(f"{quarantine}/warnings")
        winners = docs.winning_documents(docs.prepare_calls(docs.accepted_documents(parsed)))
        base = store.latest()
        current = store.rows("calls", base, store.buckets_of(winners))
        return publish_winners(store, base, current, winners, now, {"op": "import", "now": str(now)})
    finally:
        parsed.unpersist()


def remove_calls(store: CallStore, ids: DataFrame, note: dict) -> dict:
    """Publish the store without the given call ids, cascading to every child table and the index."""
    return store.publish({}, note, ids)


def purge_old_calls(store: CallStore, as_of: str | dt.date = "2025-07-01", days: int = 365) -> tuple[dict, DataFrame]:
    """Remove calls dated before ``as_of - days`` (any status) and their child rows.

    Returns the published version and the removed ids (read from the previous
    version, whose files are never overwritten).  A call exactly ``days`` old
    stays.
    """
    calls = store.table("calls")
    old = calls.filter(F.col("call_date") < F.date_sub(as_date_literal(as_of), days)).select("id")
    version = remove_calls(store, old, {"op": "purge", "as_of": str(as_of), "days": days})
    return version, old


def delete_test_calls(store: CallStore) -> tuple[dict, DataFrame]:
    """Delete every call whose status is ``test``, cascading; returns the version and the ids."""
    ids = store.table("calls").filter(F.col("status") == "test").select("id")
    version = remove_calls(store, ids, {"op": "delete_test_calls"})
    return version, ids
