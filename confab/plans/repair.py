"""Repairs of the call store: child rows that calls lack, and calls that never arrived."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from confab import schemas
from confab.functions.text import parse_json, ustrip
from confab.operators import documents as docs
from confab.operators.manifest import PROCESSED
from confab.plans import store as st
from confab.sources.documents import parse_documents

#: Where a stored document keeps the elements of each child table.
CHILD_LISTS = {
    "call_participants": ("$.participants", "array<struct<speaker_id string, name string, is_host boolean>>"),
    "call_topics": ("$.summary.topics", "array<struct<title string, points array<string>>>"),
    "call_takeaways": ("$.summary.key_takeaways", "array<string>"),
    "call_next_steps": ("$.summary.next_steps", "array<string>"),
    "call_questions": ("$.questions", "array<struct<speaker_id string, question string>>"),
}
ORDER_COLUMNS = {"call_topics": "topic_order", "call_takeaways": "takeaway_order", "call_next_steps": "step_order", "call_questions": "question_order"}
TEXT_COLUMNS = {"call_participants": "name", "call_topics": "title", "call_takeaways": "takeaway", "call_next_steps": "step", "call_questions": "question"}
CHILD_ELEMENTS = "child_table string, call_id bigint, position int, text string, speaker_id string, is_host boolean, points array<string>"


def document_elements(calls: DataFrame) -> DataFrame:
    """Every list element of the stored documents as a child row would hold it, with a ``reason`` if it can't be one.

    A document that is not a JSON object is one row without ``child_table``.
    """
    parsed = calls.select(F.col("id").alias("call_id"), parse_json("raw_data").alias("v"))
    readable = F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False))

    def elements(table: str) -> Column:
        path, kind = CHILD_LISTS[table]
        found = F.coalesce(F.try_variant_get("v", path, kind), F.array().cast(kind))
        text = TEXT_COLUMNS[table]
        speakers = F.transform(found, lambda e: e["speaker_id"]) if table == "call_participants" else None

        def element(e: Column, i: Column) -> Column:
            plain = table in ("call_takeaways", "call_next_steps")
            reason = F.when((e if plain else e[text]).isNull(), "null_text")
            if speakers is not None:
                repeated = F.array_position(speakers, e["speaker_id"]) <= i
                reason = F.when(e["speaker_id"].isNull(), "no_speaker").when(repeated, "repeated_speaker").otherwise(reason)
            return F.struct(
                F.lit(table).alias("child_table"), i.cast("int").alias("position"), (e if plain else e[text]).alias("text"),
                (e["speaker_id"] if table in ("call_participants", "call_questions") else F.lit(None).cast("string")).alias("speaker_id"),
                (F.coalesce(e["is_host"], F.lit(False)) if table == "call_participants" else F.lit(None).cast("boolean")).alias("is_host"),
                (F.coalesce(e["points"], F.array().cast("array<string>")) if table == "call_topics" else F.lit(None).cast("array<string>")).alias("points"),
                reason.alias("reason"),
            )

        return F.transform(found, element)

    kind = "array<struct<child_table string, position int, text string, speaker_id string, is_host boolean, points array<string>, reason string>>"
    broken = F.expr(f"cast(array(named_struct('child_table', null, 'position', null, 'text', null, 'speaker_id', null, 'is_host', null, 'points', null, 'reason', 'not_an_object')) as {kind})")
    every = F.when(readable, F.concat(*[elements(table).cast(kind) for table in CHILD_LISTS])).otherwise(broken)
    return parsed.select("call_id", F.inline(every)).select(*["child_table", "call_id", "position", "text", "speaker_id", "is_host", "points", "reason"])


def backfill_child_rows(store: st.CallStore, quarantine: str, out_dir: str, now: str | dt.datetime) -> DataFrame:
    """Append what the stored documents hold and the child tables lack; returns the added elements.

    A participant is known by its call and speaker, everything else by its call and
    place in its list.  Existing rows are not touched, so a second run adds nothing.
    Unusable elements go to ``quarantine`` with a reason, the added ones to ``out_dir``.
    """
    spark = store.spark
    elements = document_elements(store.table("calls")).persist()
    elements.where("reason is not null").write.mode("errorifexists").parquet(quarantine)
    keys = {table: "speaker_id" if table == "call_participants" else ORDER_COLUMNS[table] for table in CHILD_LISTS}
    kept = [store.table(table).select(F.lit(table).alias("child_table"), "call_id", F.col(key).cast("string").alias("known_as")) for table, key in keys.items()]
    known = reduce(DataFrame.unionByName, kept)
    known_as = F.when(F.col("child_table") == "call_participants", F.col("speaker_id")).otherwise(F.col("position").cast("string"))
    lacking = elements.where("reason is null").withColumn("known_as", known_as).join(known, ["child_table", "call_id", "known_as"], "left_anti")
    lacking.drop("known_as", "reason").write.mode("errorifexists").parquet(out_dir)
    elements.unpersist()
    added = spark.read.schema(CHILD_ELEMENTS).parquet(out_dir)

    def rows_of(table: str) -> DataFrame:
        named = {"created_at": st._ts(now), TEXT_COLUMNS[table]: F.col("text")} | ({ORDER_COLUMNS[table]: F.col("position")} if table in ORDER_COLUMNS else {})
        return added.where(F.col("child_table") == table).select(*[named.get(c, F.col(c)).alias(c) for c in schemas.STORE_TABLES[table].fieldNames()])

    store.append({table: rows_of(table) for table in CHILD_LISTS}, {"op": "backfill", "now": str(now)})
    return added


def lost_calls(ledger: DataFrame, calls: DataFrame, documents: DataFrame) -> DataFrame:
    """``id, processed_at, document_path, action`` of calls recorded as processed that the store lacks."""
    processed = ledger.where(F.col("outcome") == PROCESSED).groupBy(ustrip(F.col("id")).alias("id")).agg(F.max("ts").alias("processed_at"))
    lost = processed.join(calls.select(F.col("id").cast("string").alias("id")), "id", "left_anti")
    latest = docs.latest_call_documents(docs.store_rows(documents)[0])
    paths = latest.select(F.col("id").cast("string").alias("id"), F.col("path").alias("document_path"))
    action = F.when(F.col("document_path").isNotNull(), "import").otherwise("reprocess").alias("action")
    return lost.join(paths, "id", "left").select("id", "processed_at", "document_path", action)


def recover_lost_calls(store: st.CallStore, ledger: DataFrame, documents: DataFrame, out_dir: str, now: str | dt.datetime) -> DataFrame:
    """Import lost calls that have a document, and make the others pending again.

    Writes the lost calls to ``out_dir/lost`` and the ledger's next state, without the
    processed rows of calls to reprocess, to ``out_dir/ledger``.  With these, a
    second run finds no lost calls.
    """
    lost_calls(ledger, store.table("calls"), documents).write.mode("errorifexists").parquet(f"{out_dir}/lost")
    lost = store.spark.read.parquet(f"{out_dir}/lost")
    # All versions of a lost call's document, so that the import chooses among them as it always does.
    found = lost.where("action = 'import'")
    ids = docs.prepare_calls(docs.accepted_documents(parse_documents(documents))).select("id", "path", "written_at")
    versions = ids.join(found.select(F.col("id").cast("bigint").alias("id")), "id", "left_semi").select("path", "written_at")
    st.import_documents(store, documents.join(versions, ["path", "written_at"], "left_semi"), now)
    again = lost.where("action = 'reprocess'").select(F.col("id").alias("_id"))
    gone = (ustrip(F.col("id")) == F.col("_id")) & (F.col("outcome") == PROCESSED)
    ledger.join(again, gone, "left_anti").write.mode("errorifexists").parquet(f"{out_dir}/ledger")
    return lost
