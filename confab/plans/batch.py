"""A processing batch: pending manifest calls become call documents and ledger rows.

The ledger is the base ledger table plus the rows each run appends to a
ledger folder (one sub-folder per run, never rewritten).  A rerun reads both,
so calls recorded as processed are skipped and only unfinished calls are
attempted again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confab import schemas
from confab.functions.paths import call_stem
from confab.functions.text import ustrip
from confab.operators import manifest as man
from confab.operators.pages import extract_call_metadata, extract_cues
from confab.operators.speakers import page_metadata_per_call
from confab.operators.transcripts import speaker_stats
from confab.plans.unify import DOCUMENT_COLUMNS, unify_calls

DEFAULT_DATE = "2025-07-01"


def ledger_state(spark: SparkSession, base: DataFrame, appended_dir: str | None) -> DataFrame:
    """The base ledger plus every row appended under ``appended_dir`` (if any run wrote one)."""
    cols = [f.name for f in schemas.RUN_LEDGER.fields]
    out = base.select(*cols)
    if appended_dir is not None:
        try:
            extra = spark.read.schema(schemas.RUN_LEDGER).parquet(appended_dir)
            out = out.unionByName(extra.select(*cols))
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                raise
    return out


def document_stem(documents: DataFrame) -> DataFrame:
    """Adds ``stem``: the file stem of each document (title, date or 2025-07-01, id)."""
    date = F.when(F.coalesce(F.col("date_formatted"), F.lit("")) == "", F.lit(DEFAULT_DATE)).otherwise(
        F.col("date_formatted")
    )
    return documents.withColumn("stem", call_stem(F.col("title"), date, F.col("id")))


def write_call_documents(
    documents: DataFrame,
    pages: DataFrame,
    transcripts: DataFrame,
    out_dir: str,
    one_folder_per_call: bool = False,
) -> DataFrame:
    """Write unified documents plus metadata, speaker and cue side outputs as JSON.

    Every record carries its logical file name (``<stem>_final.json``,
    ``<stem>_metadata.json``, ...).  By default each kind is one JSON Lines
    dataset, which scales to any number of calls; ``one_folder_per_call``
    instead partitions by stem, one small folder per call.  NULL fields are
    kept as JSON null.  Cue files are written only for calls with cues.
    Returns ``id, path`` of the documents.
    """
    docs = document_stem(documents).persist()
    stems = docs.select("call_id", "stem", "page_path", "transcript_path")

    def write(df: DataFrame, kind: str) -> None:
        writer = df.write.mode("errorifexists").option("ignoreNullFields", False)
        if one_folder_per_call:
            writer = writer.partitionBy("stem")
        writer.json(f"{out_dir}/{kind}")

    final = docs.select(*DOCUMENT_COLUMNS, "stem", F.concat("stem", F.lit("_final.json")).alias("file"))
    write(final, "final")
    meta = extract_call_metadata(pages.join(stems.select(F.col("page_path").alias("path")), "path", "left_semi"))
    meta = meta.join(stems.withColumnRenamed("page_path", "path").select("path", "stem"), "path")
    write(meta.withColumn("file", F.concat("stem", F.lit("_metadata.json"))), "metadata")
    tr = transcripts.join(stems.select(F.col("transcript_path").alias("path")), "path", "left_semi")
    speakers = speaker_stats(tr).join(stems.withColumnRenamed("transcript_path", "path").select("path", "stem"), "path")
    write(speakers.withColumn("file", F.concat("stem", F.lit("_speakers.json"))), "speakers")
    cues = extract_cues(pages.join(stems.select(F.col("page_path").alias("path")), "path", "left_semi"))
    cues = cues.join(stems.withColumnRenamed("page_path", "path").select("path", "stem"), "path")
    write(cues.withColumn("file", F.concat("stem", F.lit("_page_transcript.json"))), "cues")
    docs.unpersist()
    spark = documents.sparkSession
    return spark.read.schema("id string, file string").json(f"{out_dir}/final").select("id", F.col("file").alias("path"))


def batch_outcomes(manifest: DataFrame, ledger: DataFrame, pages: DataFrame, transcripts: DataFrame) -> DataFrame:
    """``id, outcome`` per pending id: processed when its page metadata and transcript exist, else failed."""
    pending = man.pending_calls(manifest, ledger).select("id")
    ready = man.ready_calls(manifest, page_metadata_per_call(man.files_of_calls(pages, pending)), transcripts).select(
        F.col("call_id").cast("string").alias("id")
    )
    flagged = pending.join(ready.withColumn("ready", F.lit(True)), "id", "left")
    return flagged.select(
        "id", F.when(F.col("ready"), man.PROCESSED).otherwise(man.FAILED).alias("outcome")
    )


def process_manifest_batch(
    spark: SparkSession,
    manifest: DataFrame,
    base_ledger: DataFrame,
    pages: DataFrame,
    transcripts: DataFrame,
    out_dir: str,
    now: str | dt.datetime,
) -> DataFrame:
    """Run one batch: documents for ready pending calls, one ledger row per attempted call.

    Outputs go below ``out_dir``: ``documents/`` and ``ledger/run=<id>/``.
    The returned frame is read back from the written ledger rows, so it does
    not change when a later run appends more.
    """
    entries = man.read_manifest(manifest)
    ledger_dir = f"{out_dir}/ledger"
    ledger = ledger_state(spark, base_ledger, ledger_dir)
    outcomes = batch_outcomes(entries, ledger, pages, transcripts).cache()
    processed = outcomes.filter(F.col("outcome") == man.PROCESSED).select(F.col("id").alias("_id"))
    documents = unify_calls(entries.join(processed, ustrip(F.col("id")) == F.col("_id"), "left_semi"), pages, transcripts)
    run = uuid.uuid4().hex[:12]
    write_call_documents(documents, pages, transcripts, f"{out_dir}/documents/run={run}")
    rows = man.ledger_rows(outcomes, entries, now)
    run_dir = f"{ledger_dir}/run={run}"
    rows.write.mode("errorifexists").parquet(run_dir)
    outcomes.unpersist()
    return spark.read.schema(schemas.RUN_LEDGER).parquet(run_dir).select("id", "outcome")
