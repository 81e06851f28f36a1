"""Explicit schemas of every raw input and store table (nothing is inferred)."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


PARTICIPANT = _s(("speaker_id", StringType()), ("name", StringType()), ("is_host", BooleanType()))
TOPIC = _s(("title", StringType()), ("points", ArrayType(StringType())))
SUMMARY = _s(
    ("purpose", StringType()),
    ("key_takeaways", ArrayType(StringType())),
    ("topics", ArrayType(TOPIC)),
    ("next_steps", ArrayType(StringType())),
)
QUESTION = _s(("speaker_id", StringType()), ("question", StringType()))
TRANSCRIPT = _s(("transcript_text", StringType()))

UTTERANCE = _s(
    ("speaker", StringType()),
    ("channel", StringType()),
    ("start", LongType()),
    ("end", LongType()),
    ("text", StringType()),
    ("confidence", DoubleType()),
)

# Raw inputs.
MANIFEST = _s(
    ("id", StringType()),
    ("url", StringType()),
    ("title", StringType()),
    ("date", StringType()),
    ("date_formatted", StringType()),
    ("duration", StringType()),
)
CALL_PAGES = _s(("path", StringType()), ("saved_at", TimestampType()), ("html", StringType()))
TRANSCRIPTS = _s(
    ("path", StringType()),
    ("saved_at", TimestampType()),
    ("audio_channels", IntegerType()),
    ("utterances", ArrayType(UTTERANCE)),
)
CALL_DOCUMENTS = _s(("path", StringType()), ("written_at", TimestampType()), ("body", StringType()))
RUN_LEDGER = _s(
    ("id", StringType()),
    ("outcome", StringType()),
    ("title", StringType()),
    ("error", StringType()),
    ("ts", TimestampType()),
)
ARTIFACT_FILES = _s(("path", StringType()), ("length", LongType()), ("modified_at", TimestampType()))

# The call document (one JSON object per file).
DOCUMENT = _s(
    ("id", StringType()),
    ("url", StringType()),
    ("share_url", StringType()),
    ("title", StringType()),
    ("date", StringType()),
    ("date_formatted", StringType()),
    ("duration", StringType()),
    ("host_name", StringType()),
    ("company_domain", StringType()),
    ("participants", ArrayType(PARTICIPANT)),
    ("summary", SUMMARY),
    ("questions", ArrayType(QUESTION)),
    ("transcript_text", StringType()),
    ("extracted_at", StringType()),
    ("status", StringType()),
)

# Store tables.
CALLS = _s(
    ("id", LongType()),
    ("uuid", StringType()),
    ("url", StringType()),
    ("share_url", StringType()),
    ("title", StringType()),
    ("call_date", DateType()),
    ("date_formatted", StringType()),
    ("duration_raw", StringType()),
    ("duration_minutes", IntegerType()),
    ("host_name", StringType()),
    ("company_domain", StringType()),
    ("participant_count", IntegerType()),
    ("topics_count", IntegerType()),
    ("questions_count", IntegerType()),
    ("key_takeaways_count", IntegerType()),
    ("next_steps_count", IntegerType()),
    ("raw_data", StringType()),
    ("summary_data", SUMMARY),
    ("participants_data", ArrayType(PARTICIPANT)),
    ("transcript_data", TRANSCRIPT),
    ("extracted_at", TimestampType()),
    ("status", StringType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)
CALL_PARTICIPANTS = _s(
    ("call_id", LongType()),
    ("speaker_id", StringType()),
    ("name", StringType()),
    ("is_host", BooleanType()),
    ("created_at", TimestampType()),
)
CALL_TOPICS = _s(
    ("call_id", LongType()),
    ("title", StringType()),
    ("points", ArrayType(StringType())),
    ("topic_order", IntegerType()),
    ("created_at", TimestampType()),
)
CALL_TAKEAWAYS = _s(
    ("call_id", LongType()), ("takeaway", StringType()), ("takeaway_order", IntegerType()), ("created_at", TimestampType())
)
CALL_NEXT_STEPS = _s(
    ("call_id", LongType()), ("step", StringType()), ("step_order", IntegerType()), ("created_at", TimestampType())
)
CALL_QUESTIONS = _s(
    ("call_id", LongType()),
    ("speaker_id", StringType()),
    ("question", StringType()),
    ("question_order", IntegerType()),
    ("created_at", TimestampType()),
)
SEARCH_INDEX = _s(
    ("call_id", LongType()),
    ("field", StringType()),
    ("pos", IntegerType()),
    ("term", StringType()),
)

INPUT_TABLES = {
    "call_manifest": MANIFEST,
    "call_pages": CALL_PAGES,
    "transcripts": TRANSCRIPTS,
    "call_documents": CALL_DOCUMENTS,
    "run_ledger": RUN_LEDGER,
    "artifact_files": ARTIFACT_FILES,
}
STORE_TABLES = {
    "calls": CALLS,
    "call_participants": CALL_PARTICIPANTS,
    "call_topics": CALL_TOPICS,
    "call_takeaways": CALL_TAKEAWAYS,
    "call_next_steps": CALL_NEXT_STEPS,
    "call_questions": CALL_QUESTIONS,
    "search_index": SEARCH_INDEX,
}
CHILD_TABLES = ["call_participants", "call_topics", "call_takeaways", "call_next_steps", "call_questions"]
