"""The processing manifest, the run ledger and the artifact listing.

Ids are compared as trimmed text.  Membership questions (processed? has a
page? has a transcript?) are semi and anti joins on the id, never loops.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from confab import schemas
from confab.functions.dates import as_date_literal, parse_manifest_date
from confab.functions.paths import (
    artifact_kinds,
    artifact_path,
    call_folder,
    call_id_from_path,
    call_stem,
    folder_of,
)
from confab.functions.text import ustrip
from confab.operators.reports import combine_rows

REQUIRED_MANIFEST_FIELDS = ["id", "url", "title"]
PROCESSED = "processed"
FAILED = "failed"


def _manifest_text(manifest: DataFrame) -> DataFrame:
    return manifest.select(*[F.col(f.name).cast("string").alias(f.name) for f in schemas.MANIFEST.fields])


def split_manifest(manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(entries, rejects)``: entries with id, url and title; rejects with the missing field as ``reason``."""
    m = _manifest_text(manifest)
    reason = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in REQUIRED_MANIFEST_FIELDS])
    tagged = m.withColumn("reason", reason)
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def read_manifest(manifest: DataFrame) -> DataFrame:
    """Manifest entries that have an id, url and title, all six fields as text; repeats stay."""
    return split_manifest(manifest)[0]


def normalized_dates(manifest: DataFrame, as_of: str | dt.date = "2025-07-01") -> DataFrame:
    """Manifest rows with ``date_formatted`` filled: kept if non-empty, else parsed from ``date``, else ``as_of``."""
    given = F.col("date_formatted")
    parsed = F.date_format(parse_manifest_date(F.col("date")), "yyyy-MM-dd")
    fallback = F.date_format(as_date_literal(as_of), "yyyy-MM-dd")
    return manifest.withColumn(
        "date_formatted",
        F.when(given.isNotNull() & (given != ""), given).otherwise(F.coalesce(parsed, fallback)),
    )


def normalize_manifest(manifest: DataFrame, as_of: str | dt.date = "2025-07-01") -> DataFrame:
    return normalized_dates(_manifest_text(manifest), as_of).select("id", "title", "date_formatted")


def artifact_keys(manifest: DataFrame, as_of: str | dt.date = "2025-07-01") -> DataFrame:
    """Folder, stem and the path of every artifact kind of each manifest call (distinct rows)."""
    m = normalized_dates(_manifest_text(manifest), as_of)
    folder = call_folder(F.col("date_formatted"), F.col("id"))
    stem = call_stem(F.col("title"), F.col("date_formatted"), F.col("id"))
    keyed = m.select("id", folder.alias("folder"), stem.alias("stem"), F.explode(artifact_kinds()).alias("k"))
    return keyed.select(
        "id",
        F.col("k.kind").alias("kind"),
        "folder",
        "stem",
        artifact_path(F.col("k.kind"), F.col("k.suffix"), F.col("folder"), F.col("stem")).alias("path"),
    ).distinct()


def missing_artifacts(manifest: DataFrame, files: DataFrame, as_of: str | dt.date = "2025-07-01") -> DataFrame:
    """Per manifest id, whether its audio, transcript and page files still need producing."""
    wanted = artifact_keys(manifest, as_of).filter(F.col("kind").isin("mp3", "speakers_json", "html"))
    present = files.select("path").distinct().withColumn("present", F.lit(True))
    found = wanted.join(present, "path", "left")

    def needs(kind: str) -> Column:
        return ~F.coalesce(F.max(F.when(F.col("kind") == kind, F.coalesce("present", F.lit(False)))), F.lit(False))

    return found.groupBy("id").agg(
        needs("mp3").alias("needs_audio"),
        needs("speakers_json").alias("needs_transcript"),
        needs("html").alias("needs_page"),
    )


def _trimmed_ids(df: DataFrame) -> Column:
    return ustrip(F.col("id"))


def pending_calls(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct manifest ids without a ``processed`` ledger row, with their failed attempts."""
    ids = manifest.select(_trimmed_ids(manifest).alias("id")).filter(F.col("id").isNotNull()).distinct()
    led = ledger.select(_trimmed_ids(ledger).alias("id"), "outcome")
    done = led.filter(F.col("outcome") == PROCESSED).select("id")
    fails = led.filter(F.col("outcome") == FAILED).groupBy("id").agg(F.count(F.lit(1)).alias("failed_attempts"))
    return (
        ids.join(done, "id", "left_anti")
        .join(fails, "id", "left")
        .select("id", F.coalesce("failed_attempts", F.lit(0)).cast("bigint").alias("failed_attempts"))
    )


def batch_progress(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Total, processed, failed attempts, remaining and the failure list of the batch.

    The failure list is the one unbounded part: it is built by a sorted
    ``collect_list`` of the failed rows only.
    """
    ids = manifest.select(_trimmed_ids(manifest).alias("id")).filter(F.col("id").isNotNull()).distinct()
    led = ledger.select(_trimmed_ids(ledger).alias("id"), "outcome", "title", "error", "ts").join(ids, "id", "left_semi")
    done_ids = led.filter(F.col("outcome") == PROCESSED).select("id").distinct()
    failed = led.filter(F.col("outcome") == FAILED)
    totals = ids.agg(F.count(F.lit(1)).alias("total"))
    done = done_ids.agg(F.count(F.lit(1)).alias("processed"))
    fails = failed.agg(
        F.count(F.lit(1)).alias("failed_attempts"),
        F.array_sort(F.collect_list(F.struct("ts", "id", "title", "error"))).alias("_f"),
    )
    row = combine_rows(totals, done, fails)
    return row.select(
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        F.coalesce("processed", F.lit(0)).cast("bigint").alias("processed"),
        F.coalesce("failed_attempts", F.lit(0)).cast("bigint").alias("failed_attempts"),
        (F.coalesce("total", F.lit(0)) - F.coalesce("processed", F.lit(0))).cast("bigint").alias("remaining"),
        F.transform(
            F.coalesce("_f", F.array().cast("array<struct<ts:timestamp,id:string,title:string,error:string>>")),
            lambda x: F.struct(x["id"].alias("id"), x["title"].alias("title"), x["error"].alias("error"), x["ts"].alias("ts")),
        ).alias("failures"),
    )


def files_of_calls(files: DataFrame, ids: DataFrame) -> DataFrame:
    """The files whose path names one of the calls of ``id``, chosen before any of them is parsed."""
    wanted = ids.select(ustrip(F.col("id")).try_cast("bigint").alias("_call")).where("_call is not null").distinct()
    return files.join(wanted, call_id_from_path(files["path"]) == wanted["_call"], "left_semi")


def ready_calls(manifest: DataFrame, metadata_per_call: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Manifest calls with readable page metadata and a transcript file (empty ones count)."""
    ids = manifest.select(ustrip(F.col("id")).try_cast("bigint").alias("call_id")).filter(
        F.col("call_id").isNotNull()
    ).distinct()
    tr = (
        transcripts.select(call_id_from_path(F.col("path")).alias("call_id"), "path")
        .filter(F.col("call_id").isNotNull())
        .groupBy("call_id")
        .agg(F.max("path").alias("transcript_path"))
    )
    return ids.join(metadata_per_call.select("call_id", "page_path"), "call_id").join(tr, "call_id").select(
        "call_id", "page_path", "transcript_path"
    )


def storage_usage(files: DataFrame) -> DataFrame:
    """Files and bytes per folder plus a total row, each with a readable size label."""
    per_folder = (
        files.select(F.coalesce(folder_of(F.col("path")), F.lit("")).alias("folder"), "length")
        .groupBy("folder")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes"))
        .withColumn("level", F.lit("folder"))
    )
    total = per_folder.agg(F.sum("files").cast("bigint").alias("files"), F.sum("bytes").cast("bigint").alias("bytes")).select(
        F.lit("total").alias("level"), F.lit(None).cast("string").alias("folder"),
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
    )
    both = per_folder.select("level", "folder", "files", "bytes").unionByName(total)
    return both.withColumn("label", size_label(F.col("bytes")))


def size_label(n: Column) -> Column:
    """``v unit`` with one decimal, stepping B, KB, MB, GB by 1024 and TB beyond."""
    b = F.coalesce(n, F.lit(0)).cast("double")
    units = ["B", "KB", "MB", "GB", "TB"]
    expr = None
    for i, unit in enumerate(units):
        if i == len(units) - 1:
            cond = F.lit(True)
        else:
            cond = b < F.pow(F.lit(1024.0), F.lit(i + 1))
        text = F.format_string(f"%.1f {unit}", b / F.pow(F.lit(1024.0), F.lit(i)))
        expr = F.when(cond, text) if expr is None else expr.when(cond, text)
    return expr


def ledger_rows(outcomes: DataFrame, manifest: DataFrame, now: str | dt.datetime) -> DataFrame:
    """Ledger rows for ``(id, outcome[, error])`` outcomes, with a manifest title of each id."""
    titles = manifest.select(ustrip(F.col("id")).alias("id"), "title").groupBy("id").agg(F.min("title").alias("title"))
    error = F.col("error") if "error" in outcomes.columns else F.lit(None).cast("string")
    o = outcomes.select("id", "outcome", error.alias("error"))
    ts = F.to_timestamp(F.lit(now)) if isinstance(now, str) else F.lit(now)
    return o.join(titles, "id", "left").select(
        "id",
        "outcome",
        "title",
        F.when(F.col("outcome") == FAILED, F.coalesce("error", F.lit("call not ready: page metadata or transcript missing"))).alias("error"),
        ts.alias("ts"),
    )


def record_progress(ledger: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The ledger's next state: every earlier row unchanged plus this run's rows."""
    cols = ["id", "outcome", "title", "error", "ts"]
    return ledger.select(*cols).unionByName(new_rows.select(*cols))


# Reference SQL (DuckDB) for the manifest and ledger queries.
READ_MANIFEST_SQL = """
SELECT id, url, title, date, date_formatted, duration FROM call_manifest
WHERE id IS NOT NULL AND url IS NOT NULL AND title IS NOT NULL
"""

PENDING_CALLS_SQL = """
WITH ids AS (SELECT DISTINCT trim(id) AS id FROM call_manifest WHERE id IS NOT NULL),
     l AS (SELECT trim(id) AS id, outcome FROM run_ledger)
SELECT i.id, (SELECT count(*) FROM l WHERE l.id = i.id AND l.outcome = 'failed') AS failed_attempts
FROM ids i
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.id = i.id AND l.outcome = 'processed')
"""
