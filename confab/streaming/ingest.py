"""Incremental ingestion of call document files into the call store, exactly once.

New document files are read as a stream; each micro-batch is applied with
``foreachBatch``:

1. Parse and gate the batch's documents and write one ledger row per document
   to ``<ledger>/batch=<id>`` (overwritten on replay, so never doubled).
2. Merge the batch's accepted documents with the best document this ingest has
   applied for the same ids (kept in the store as ``ingested_documents``); per
   id the newest ``written_at`` wins, ties by greater path, whatever batch
   brought it.
3. Upsert the winners on the rows that those calls had before this ingest, so
   the final store equals one import of all documents, and publish every table
   with the batch id in the version record.

A call that something else has imported or deleted since counts as it is now:
that change also retires what this ingest remembers of the call.  A batch whose
id is already recorded is skipped, so a batch replayed after a failure between
publishing and committing the stream checkpoint changes nothing.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confab import schemas
from confab.operators import documents as docs
from confab.plans import store as st
from confab.sources.documents import parse_documents

RESULT_COLUMNS = ["id", "title", "call_date", "duration_minutes", "status", "participant_count"]
INGESTED = "ingested_documents"


def _already_applied(version: dict, ingest_id: str, batch_id: int) -> bool:
    return json.loads(version["note"]).get("applied", {}).get(ingest_id, -1) >= batch_id


def apply_batch(
    store: st.CallStore,
    batch: DataFrame,
    batch_id: int,
    ingest_id: str,
    ledger_dir: str,
    now: str | dt.datetime,
) -> None:
    """Apply one micro-batch of ``(path, written_at, body)`` documents to the store."""
    parsed = parse_documents(batch).cache()
    ledger = docs.with_reject_reason(parsed).select(
        F.coalesce(F.col("id"), F.col("path")).alias("id"),
        F.when(F.col("reason").isNull(), "processed").otherwise("failed").alias("outcome"),
        "title",
        F.col("reason").alias("error"),
        st._ts(now).alias("ts"),
    )
    ledger.write.mode("overwrite").parquet(f"{ledger_dir}/batch={batch_id}")

    latest = store.latest()
    if _already_applied(latest, ingest_id, batch_id):
        parsed.unpersist()
        return
    documents = docs.prepare_calls(docs.accepted_documents(parsed))
    ids = documents.select("id").distinct()
    buckets = store.buckets_of(ids)
    calls = store.rows("calls", latest, buckets).join(ids, "id", "left_semi")
    if INGESTED in latest["tables"]:
        earlier = store.rows(INGESTED, latest, buckets).where(F.col("ingest") == ingest_id).join(ids, "id", "left_semi")
        documents = documents.unionByName(earlier.drop("versions", "ingest", "before"))
        before = earlier.where(F.col("before").isNotNull()).select("before.*")
        calls = calls.join(earlier.select("id"), "id", "left_anti").unionByName(before)
    winners = docs.winning_documents(documents)
    replaced_rows = calls.select("id", F.struct(*[F.col(c) for c in st.CALL_COLUMNS]).alias("before"))
    ingested = winners.join(replaced_rows, "id", "left").withColumn("ingest", F.lit(ingest_id))
    note = {"op": "ingest", "now": str(now), "applied": {ingest_id: batch_id}}
    st.publish_winners(store, latest, calls, winners, now, note, {INGESTED: ingested})
    parsed.unpersist()


def incremental_ingest(
    spark: SparkSession,
    source_dir: str,
    store: st.CallStore,
    checkpoint_dir: str,
    ledger_dir: str,
    now: str | dt.datetime,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest every document file under ``source_dir`` not seen before; returns the resulting calls.

    Progress lives in ``checkpoint_dir``: run again (after a stop or with new
    files) and only unseen files are read.
    """
    reader = spark.readStream.schema(schemas.CALL_DOCUMENTS).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir).select("path", "written_at", "body")
    ingest_id = checkpoint_dir.rstrip("/")

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_batch(store, batch, batch_id, ingest_id, ledger_dir, now)

    query = (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.tables()["calls"].select(*RESULT_COLUMNS)
