"""Streaming extraction: saved pages and speech-to-text files read as new files arrive.

Both jobs write to Spark's file sink, whose commit log makes every output
file visible exactly once, and keep their progress in a checkpoint folder:
a stopped job restarted on the same checkpoint neither loses nor repeats a
file.  Each input file is one row, so no state is kept between files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confab import schemas
from confab.functions.rows import keep_where
from confab.operators.pages import extract_call_metadata, with_payload
from confab.operators.transcripts import speaker_stats

PAGE_COLUMNS = ["path", "call_id", "title", "host_name", "started_at"]
SPEAKER_SUMMARY_COLUMNS = ["path", "call_id", "speaker", "total_ms", "utterance_count"]


def _stream(spark: SparkSession, schema, source_dir: str, pattern: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _run(df: DataFrame, out: str, checkpoint: str):
    return (
        df.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out)
    )


def stream_page_extraction(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Extract call metadata from page files as they arrive; pages without metadata go to ``rejects``.

    Runs until every file present is processed (``availableNow``) and
    returns the accumulated ``metadata`` output.
    """
    pages = _stream(spark, schemas.CALL_PAGES, source_dir, pattern, max_files_per_trigger)
    meta = extract_call_metadata(pages).select(*PAGE_COLUMNS)
    rejects = pages_without_metadata_stream(pages)
    queries = [
        _run(meta, f"{out_dir}/metadata", f"{checkpoint_dir}/metadata"),
        _run(rejects, f"{out_dir}/rejects", f"{checkpoint_dir}/rejects"),
    ]
    for q in queries:
        q.awaitTermination()
    return spark.read.schema(meta.schema).parquet(f"{out_dir}/metadata").select(*PAGE_COLUMNS)


def pages_without_metadata_stream(pages: DataFrame) -> DataFrame:
    """Streaming form of the reject rule: no decodable ``data-page`` JSON object (no join needed)."""
    return keep_where(with_payload(pages), F.col("_v").isNull()).select(
        "path", "saved_at", F.lit("no readable page metadata").alias("reason")
    )


def stream_transcript_stats(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append per-file, per-speaker talk-time rows to a speaker summary table as files arrive."""
    files = _stream(spark, schemas.TRANSCRIPTS, source_dir, pattern, max_files_per_trigger)
    summary = speaker_stats(files).select(*SPEAKER_SUMMARY_COLUMNS)
    _run(summary, out_dir, checkpoint_dir).awaitTermination()
    return spark.read.schema(summary.schema).parquet(out_dir).select(*SPEAKER_SUMMARY_COLUMNS)

