"""From saved pages and transcripts to stored calls, and rebuilding documents after a change of rules."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from confab import schemas
from confab.operators import documents as docs
from confab.operators import manifest as man
from confab.operators.speakers import page_metadata_per_call
from confab.plans.batch import document_stem, ledger_state
from confab.plans.store import CallStore, import_documents
from confab.plans.unify import DOCUMENT_COLUMNS, unify_calls
from confab.sources.documents import parse_documents

OUTCOMES = "id string, outcome string, reason string"
TEXT_FIELDS = ["url", "share_url", "title", "date", "date_formatted", "duration", "host_name", "company_domain"]


def build_documents(calls: DataFrame, pages: DataFrame, transcripts: DataFrame, now: str, path: str) -> DataFrame:
    """Write the documents of ready calls to a new folder, as rows of a document table with their ``call_id``."""
    built = document_stem(unify_calls(calls, pages, transcripts, extracted_at=now))
    name = F.concat(F.col("call_id").cast("string"), F.lit("/"), F.col("stem"), F.lit("_final.json"))
    body = F.to_json(F.struct(*DOCUMENT_COLUMNS), {"ignoreNullFields": "false"})
    built.select("call_id", name.alias("path"), F.to_timestamp(F.lit(now)).alias("written_at"), body.alias("body")).write.mode("errorifexists").parquet(path)
    return calls.sparkSession.read.parquet(path)


def load_pending_calls(
    store: CallStore, manifest: DataFrame, base_ledger: DataFrame, pages: DataFrame, transcripts: DataFrame, out_dir: str, now: str
) -> DataFrame:
    """Build, check and store every pending call: ``id, outcome, reason``.

    A call is ``loaded``, ``rejected`` with the first rule its document breaks, or
    ``not_ready`` without a readable page (``no_page``) or transcript
    (``no_transcript``).  The store changes before the ledger does, so a run that
    stops in between is repeated as a whole and gives the same store.  Below
    ``out_dir`` are the documents of loaded calls, the rejected ones with their
    reason, and the ledger rows, which the next run reads.
    """
    spark, run = store.spark, f"run={uuid.uuid4().hex[:12]}"
    pending = man.pending_calls(manifest, ledger_state(spark, base_ledger, f"{out_dir}/ledger"))
    pending.select("id", F.col("id").try_cast("bigint").alias("call_id")).write.parquet(f"{out_dir}/pending/{run}")
    pending = spark.read.parquet(f"{out_dir}/pending/{run}")
    built = build_documents(pending, pages, transcripts, now, f"{out_dir}/built/{run}")
    reasons = docs.with_reject_reason(parse_documents(built)).select("path", "reason").join(built.select("path", "call_id"), "path")

    # Whether a page is readable has to be found out only for calls without a document.
    lacking = pending.join(built.select("call_id"), "call_id", "left_anti")
    with_page = page_metadata_per_call(man.files_of_calls(pages, lacking)).select("call_id", F.lit(True).alias("has_page"))
    outcome = F.when(F.col("path").isNull(), "not_ready").when(F.col("reason").isNotNull(), "rejected").otherwise("loaded")
    reason = F.when(F.col("path").isNotNull(), F.col("reason")).when(F.col("has_page"), "no_transcript").otherwise("no_page")
    found = pending.join(reasons, "call_id", "left").join(with_page, "call_id", "left")
    found.select("id", "call_id", outcome.alias("outcome"), reason.alias("reason")).write.parquet(f"{out_dir}/outcomes/{run}")
    outcomes = spark.read.schema(OUTCOMES + ", call_id bigint").parquet(f"{out_dir}/outcomes/{run}")

    loaded = built.join(outcomes.where("outcome = 'loaded'"), "call_id", "left_semi").select(*schemas.CALL_DOCUMENTS.fieldNames())
    loaded.write.parquet(f"{out_dir}/documents/{run}")
    import_documents(store, built.drop("call_id"), now, quarantine=f"{out_dir}/quarantine/{run}")
    recorded = F.when(F.col("outcome") == "loaded", man.PROCESSED).otherwise(man.FAILED)
    rows = man.ledger_rows(outcomes.select("id", recorded.alias("outcome"), F.col("reason").alias("error")), manifest, now)
    rows.write.parquet(f"{out_dir}/ledger/{run}")
    return outcomes.drop("call_id")


def _participants(people: Column) -> Column:
    """The entries in an order of their own; one that doesn't say so is no host."""
    entries = F.transform(people, lambda p: F.struct(p["speaker_id"].alias("speaker_id"), p["name"].alias("name"), F.coalesce(p["is_host"], F.lit(False)).alias("is_host")))
    return F.array_sort(F.coalesce(entries, F.array().cast(schemas.DOCUMENT["participants"].dataType)))


def _questions(asked: Column) -> Column:
    entries = F.transform(asked, lambda q: F.struct(q["speaker_id"].alias("speaker_id"), q["question"].alias("question")))
    return F.coalesce(entries, F.array().cast(schemas.DOCUMENT["questions"].dataType))


def rebuild_documents(manifest: DataFrame, pages: DataFrame, transcripts: DataFrame, documents: DataFrame, out_dir: str, now: str) -> DataFrame:
    """Build all documents anew and name the fields that differ from the current ones: ``id, changed``.

    Current is the newest accepted version of a call's document.  Neither it nor the
    store changes; the new documents of changed calls go to ``out_dir/documents``.
    Calls that lack a new or a current document are left out.
    """
    spark = manifest.sparkSession
    fields = [*TEXT_FIELDS, "participants", "questions", "transcript_text"]
    accepted = docs.accepted_documents(parse_documents(documents)).select(F.col("id").cast("bigint").alias("id"), "written_at", "path", F.struct(*fields).alias("old"))
    current = accepted.groupBy("id").agg(F.max_by("old", F.struct("written_at", "path")).alias("old"))
    new = unify_calls(manifest, pages, transcripts, extracted_at=now).select(F.col("id").cast("bigint").alias("_id"), F.struct(*DOCUMENT_COLUMNS).alias("new"))
    alike = {"participants": _participants, "questions": _questions}

    def name_if_changed(field: str) -> Column:
        old, own = (alike.get(field, lambda c: c)(F.col(side)[field]) for side in ("old", "new"))
        return F.when(~own.eqNullSafe(old), field)

    compared = new.join(current, F.col("_id") == F.col("id")).select("id", F.array_compact(F.array(*map(name_if_changed, fields))).alias("changed"), "new")
    compared.where(F.size("changed") > 0).write.mode("errorifexists").parquet(f"{out_dir}/documents")
    return spark.read.parquet(f"{out_dir}/documents").select("id", "changed")
