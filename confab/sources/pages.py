"""Saved call pages and speech-to-text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StructType

from confab import schemas
from confab.sources.tables import file_path
from confab.functions.paths import call_id_from_path


def read_pages(pages: DataFrame) -> DataFrame:
    """``path, call_id, saved_at, html`` of saved pages; the call id comes from the folder name."""
    return pages.select("path", call_id_from_path(F.col("path")).alias("call_id"), "saved_at", "html")


def read_page_files(spark: SparkSession, folder: str, pattern: str = "*.html") -> DataFrame:
    """Saved pages below ``folder`` read whole as UTF-8, one row per file (``path, saved_at, html``).

    ``_metadata.file_path`` is a URI, so percent-escapes are decoded to give
    the path as listed (names carry spaces and accented letters).
    """
    raw = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .text(folder, wholetext=True)
    )
    return raw.select(
        file_path().alias("path"),
        F.col("_metadata.file_modification_time").alias("saved_at"),
        F.col("value").alias("html"),
    )


def list_files(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    """A listing of the files below ``folder`` (``path, length, modified_at``) without reading their contents."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(folder).select(
        F.url_decode(F.regexp_replace(F.col("path"), r"\+", "%2B")).alias("path"),
        F.col("length").cast("bigint").alias("length"),
        F.col("modificationTime").alias("modified_at"),
    )


def read_utterances(transcripts: DataFrame) -> DataFrame:
    """One row per utterance of each speech-to-text file, with its 0-based position.

    Map-only: each file's utterances are one array, flattened in place.
    Files with no utterances give no rows here.
    """
    return transcripts.select(
        "path",
        call_id_from_path(F.col("path")).alias("call_id"),
        F.coalesce("audio_channels", F.lit(1)).alias("audio_channels"),
        F.posexplode("utterances").alias("pos", "u"),
    ).select(
        "path",
        "call_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("u.speaker").alias("speaker"),
        F.col("u.channel").alias("channel"),
        F.col("u.start").alias("start_ms"),
        F.col("u.end").alias("end_ms"),
        F.col("u.text").alias("text"),
        F.col("u.confidence").alias("confidence"),
        "audio_channels",
    )


def read_transcript_files(spark: SparkSession, folder: str, pattern: str = "*_speakers.json") -> DataFrame:
    """Speech-to-text JSON files below ``folder`` as ``path, saved_at, audio_channels, utterances``."""
    file_schema = StructType([schemas.TRANSCRIPTS["audio_channels"], schemas.TRANSCRIPTS["utterances"]])
    return (
        spark.read.schema(file_schema)
        .option("multiLine", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .json(folder)
        .select(
            file_path().alias("path"),
            F.col("_metadata.file_modification_time").alias("saved_at"),
            "audio_channels",
            "utterances",
        )
    )


# Reference SQL (DuckDB) of read_pages.
READ_PAGES_SQL = """
SELECT path,
       CASE WHEN strpos(regexp_extract(path, '([^/]*)/[^/]*$', 1), ' - ') > 0
            THEN TRY_CAST(NULLIF(regexp_extract(string_split(regexp_extract(path, '([^/]*)/[^/]*$', 1), ' - ')[-1],
                                                '^([0-9]+)', 1), '') AS BIGINT) END AS call_id,
       CAST(saved_at AS TIMESTAMP) AS saved_at, html
FROM call_pages
"""
