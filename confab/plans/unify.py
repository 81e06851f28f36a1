"""Building the unified call document of every ready call."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confab import schemas
from confab.functions.paths import call_id_from_path
from confab.functions.text import ustrip
from confab.operators.pages import derived_field_columns
from confab.operators.speakers import _mapping, _resolve, page_summaries, transcript_summaries

DOCUMENT_COLUMNS = [f.name for f in schemas.DOCUMENT.fields]


def utc_now_text() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def unify_calls(
    manifest: DataFrame,
    pages: DataFrame,
    transcripts: DataFrame,
    summaries: DataFrame | None = None,
    extracted_at: str | None = None,
) -> DataFrame:
    """One call document per ready call, from its page, transcript, speaker mapping and questions.

    Id, url and title come from the page, never the manifest.  Without a
    ``summaries`` table (``call_id, summary``) the summary's purpose is the
    title and its lists are empty.  Besides the document fields the result
    keeps ``call_id`` and the source paths for side outputs.
    """
    wanted = manifest.select(ustrip(F.col("id")).try_cast("bigint").alias("call_id")).filter(
        F.col("call_id").isNotNull()
    ).distinct()

    def of_wanted_calls(files: DataFrame) -> DataFrame:
        """The files of wanted calls, known by their paths, before any text is parsed."""
        return files.join(wanted, call_id_from_path(files["path"]) == wanted["call_id"], "left_semi")

    page_sums = page_summaries(of_wanted_calls(pages))
    metadata = page_sums.filter(F.col("page_path").isNotNull()).drop("cue_page_path", "names")
    names = page_sums.select("call_id", "names")
    sums = transcript_summaries(of_wanted_calls(transcripts))
    resolved = _resolve(_mapping(sums, names), metadata)
    participants = resolved.groupBy("call_id").agg(
        F.array_sort(F.collect_list(F.struct("label_rank", "speaker_id", "name", "is_host"))).alias("_p")
    )
    # Ready calls: listed in the manifest, with page metadata and a transcript file
    # (every transcript file has a summary row, empty or not).
    base = (
        wanted.join(metadata, "call_id")
        .join(sums, "call_id")
        .join(participants, "call_id", "left")
        .select("*", *derived_field_columns())
    )
    if summaries is not None:
        base = base.join(summaries.select("call_id", F.col("summary").alias("_summary")), "call_id", "left")
    else:
        base = base.withColumn("_summary", F.lit(None).cast(schemas.SUMMARY))
    empty = F.array().cast("array<string>")
    default_summary = F.struct(
        F.coalesce("title", F.lit("")).alias("purpose"),
        empty.alias("key_takeaways"),
        F.array().cast("array<struct<title:string,points:array<string>>>").alias("topics"),
        empty.alias("next_steps"),
    )
    stamp = extracted_at or utc_now_text()
    return base.select(
        "call_id",
        "page_path",
        "transcript_path",
        F.coalesce(F.col("page_call_id"), F.col("call_id")).cast("string").alias("id"),
        F.coalesce("permalink", F.lit("")).alias("url"),
        F.coalesce("share_url", F.lit("")).alias("share_url"),
        F.coalesce("title", F.lit("")).alias("title"),
        F.col("date_display").alias("date"),
        "date_formatted",
        "duration",
        "host_name",
        "company_domain",
        F.coalesce(
            F.transform("_p", lambda p: F.struct(p["speaker_id"].alias("speaker_id"), p["name"].alias("name"), p["is_host"].alias("is_host"))),
            F.array().cast(schemas.DOCUMENT["participants"].dataType),
        ).alias("participants"),
        F.coalesce("_summary", default_summary).alias("summary"),
        F.col("questions").cast(schemas.DOCUMENT["questions"].dataType).alias("questions"),
        "transcript_text",
        F.lit(stamp).alias("extracted_at"),
        F.lit("extracted").alias("status"),
    )
