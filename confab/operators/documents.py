"""Validation, the store's constraint gate, and shaping documents into store rows.

Documents flow ``parse -> enforce_constraints -> prepare_calls ->
winning_documents -> explode_*``.  Validation warnings are advisory and never
drop a row; the constraint gate is what the store enforces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from confab.functions.dates import parse_instant, strict_iso_date
from confab.functions.durations import label_minutes
from confab.functions.rows import keep_where
from confab.sources.documents import parse_documents


def _has(key: str) -> Column:
    return F.array_contains(F.col("keys"), key)


def _any(arr: Column, pred) -> Column:
    return F.coalesce(F.exists(arr, pred), F.lit(False))


def _participant_lacks_id_or_name() -> Column:
    return _any(F.col("participants"), lambda p: p["speaker_id"].isNull() | p["name"].isNull())


def _topic_lacks_title() -> Column:
    return _any(F.col("summary.topics"), lambda t: t["title"].isNull())


def _question_lacks_text() -> Column:
    return _any(F.col("questions"), lambda q: q["question"].isNull())


# --------------------------------------------------------------------------- advisory validation


def validate_calls(parsed: DataFrame) -> DataFrame:
    """Every non-corrupt parsed document with its list of advisory warning codes (possibly empty)."""
    df = parsed
    checks = [
        ("missing_id", F.col("id").isNull()),
        ("missing_url", F.col("url").isNull()),
        ("missing_title", F.col("title").isNull()),
        ("missing_date", F.col("date").isNull()),
        ("missing_date_formatted", F.col("date_formatted").isNull()),
        ("missing_duration", F.col("duration").isNull()),
        ("bad_date", F.col("date_formatted").isNotNull() & strict_iso_date(F.col("date_formatted")).isNull()),
        ("participant_missing_id_or_name", _participant_lacks_id_or_name()),
        ("topic_missing_title", _topic_lacks_title()),
        ("question_missing_text", _question_lacks_text()),
    ]
    warnings = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]))
    out = df.select("path", "written_at", "id", warnings.alias("warnings"), "corrupt")
    return keep_where(out, ~F.col("corrupt")).drop("corrupt")


# --------------------------------------------------------------------------- hard constraints

REJECT_REASONS = [
    "corrupt",
    "bad_id",
    "null_url",
    "null_title",
    "bad_date",
    "null_list",
    "null_child_text",
    "duplicate_speaker",
]


def _id_is_valid() -> Column:
    json_type = F.col("id_json_type")
    integer = json_type.endswith("INT")
    digits = (json_type == "STRING") & F.col("id").rlike(r"^[0-9]+\z") & F.col("id").try_cast("bigint").isNotNull()
    return F.coalesce(integer | digits, F.lit(False))


def _null_list() -> Column:
    return (
        (_has("participants") & F.col("participants").isNull())
        | (_has("summary") & F.col("summary").isNull())
        | (_has("questions") & F.col("questions").isNull())
    )


def _null_child_text() -> Column:
    return (
        _participant_lacks_id_or_name()
        | _topic_lacks_title()
        | _any(F.col("summary.key_takeaways"), lambda x: x.isNull())
        | _any(F.col("summary.next_steps"), lambda x: x.isNull())
        | _question_lacks_text()
    )


def _duplicate_speaker() -> Column:
    ids = F.transform("participants", lambda p: p["speaker_id"])
    return F.coalesce(F.size(F.array_distinct(ids)) < F.size("participants"), F.lit(False))


def with_reject_reason(parsed: DataFrame) -> DataFrame:
    """Parsed documents plus ``reason``, the first constraint each one breaks (NULL when accepted)."""
    reason = (
        F.when(F.col("corrupt"), "corrupt")
        .when(~_id_is_valid(), "bad_id")
        .when(F.col("url").isNull(), "null_url")
        .when(F.col("title").isNull(), "null_title")
        .when(strict_iso_date(F.col("date_formatted")).isNull(), "bad_date")
        .when(_null_list(), "null_list")
        .when(_null_child_text(), "null_child_text")
        .when(_duplicate_speaker(), "duplicate_speaker")
    )
    return parsed.withColumn("reason", reason)


def enforce_constraints(parsed: DataFrame) -> DataFrame:
    """Split parsed documents into accepted and rejected: ``path, written_at, id, accepted, reason``."""
    return with_reject_reason(parsed).select(
        "path", "written_at", "id", F.col("reason").isNull().alias("accepted"), "reason"
    )


def accepted_documents(parsed: DataFrame) -> DataFrame:
    tagged = with_reject_reason(parsed)
    return keep_where(tagged, F.col("reason").isNull()).drop("reason")


def rejected_documents(parsed: DataFrame) -> DataFrame:
    """The quarantine rows: path, written_at, id, reason and the raw body."""
    tagged = with_reject_reason(parsed).select("path", "written_at", "id", "reason", "raw")
    return keep_where(tagged, F.col("reason").isNotNull())


# --------------------------------------------------------------------------- documents to store rows

CALL_ROW_COLUMNS = [
    "id", "url", "share_url", "title", "call_date", "date_formatted", "duration_raw", "duration_minutes",
    "host_name", "company_domain", "participant_count", "topics_count", "questions_count",
    "key_takeaways_count", "next_steps_count", "raw_data", "summary_data", "participants_data",
    "transcript_data", "extracted_at", "status",
]


def _size0(arr: Column) -> Column:
    return F.coalesce(F.size(arr), F.lit(0)).cast("int")


def prepare_calls(accepted: DataFrame) -> DataFrame:
    """Accepted documents shaped like ``calls`` rows, plus ``path``, ``written_at`` and key-presence flags.

    ``has_duration`` and ``has_transcript`` record whether the document carried
    those keys; an upsert keeps the stored minutes or transcript when it did not.
    ``questions`` keeps the parsed question list for the question child rows.
    """
    return accepted.select(
        "path",
        "written_at",
        F.col("id").cast("bigint").alias("id"),
        "url",
        "share_url",
        "title",
        F.to_date("date_formatted", "yyyy-MM-dd").alias("call_date"),
        "date_formatted",
        F.col("duration").alias("duration_raw"),
        label_minutes(F.col("duration")).alias("duration_minutes"),
        "host_name",
        "company_domain",
        _size0(F.col("participants")).alias("participant_count"),
        _size0(F.col("summary.topics")).alias("topics_count"),
        _size0(F.col("questions")).alias("questions_count"),
        _size0(F.col("summary.key_takeaways")).alias("key_takeaways_count"),
        _size0(F.col("summary.next_steps")).alias("next_steps_count"),
        F.col("raw").alias("raw_data"),
        F.col("summary").alias("summary_data"),
        F.col("participants").alias("participants_data"),
        F.when(_has("transcript_text"), F.struct(F.col("transcript_text").alias("transcript_text"))).alias(
            "transcript_data"
        ),
        parse_instant(F.col("extracted_at")).alias("extracted_at"),
        "status",
        _has("duration").alias("has_duration"),
        _has("transcript_text").alias("has_transcript"),
        "questions",
    )


def winning_documents(prepared: DataFrame) -> DataFrame:
    """Per id, the newest version (``written_at``, then greater ``path``) and the number of versions.

    A ``max_by`` aggregate is combined map-side, so even an id with a third of
    all versions ships one row per task to the shuffle.
    """
    cols = [c for c in prepared.columns if c != "id"]
    order = F.struct("written_at", "path")
    return (
        prepared.groupBy("id")
        .agg(F.max_by(F.struct(*cols), order).alias("w"), F.count(F.lit(1)).alias("versions"))
        .select("id", "w.*", "versions")
    )


def latest_call_documents(prepared: DataFrame) -> DataFrame:
    return winning_documents(prepared).select("id", "path", "written_at", "title", "versions")


# --------------------------------------------------------------------------- child rows


def explode_participants(winners: DataFrame) -> DataFrame:
    return winners.select(F.col("id").alias("call_id"), F.inline("participants_data")).select(
        "call_id", "speaker_id", "name", F.coalesce("is_host", F.lit(False)).alias("is_host")
    )


def explode_topics(winners: DataFrame) -> DataFrame:
    return winners.select(
        F.col("id").alias("call_id"), F.posexplode("summary_data.topics").alias("topic_order", "t")
    ).select(
        "call_id",
        F.col("t.title").alias("title"),
        F.coalesce(F.col("t.points"), F.array().cast("array<string>")).alias("points"),
        F.col("topic_order").cast("int"),
    )


def explode_takeaways(winners: DataFrame) -> DataFrame:
    return winners.select(
        F.col("id").alias("call_id"), F.posexplode("summary_data.key_takeaways").alias("takeaway_order", "takeaway")
    ).select("call_id", "takeaway", F.col("takeaway_order").cast("int"))


def explode_next_steps(winners: DataFrame) -> DataFrame:
    return winners.select(
        F.col("id").alias("call_id"), F.posexplode("summary_data.next_steps").alias("step_order", "step")
    ).select("call_id", "step", F.col("step_order").cast("int"))


def explode_questions(winners: DataFrame) -> DataFrame:
    return winners.select(
        F.col("id").alias("call_id"), F.posexplode("questions").alias("question_order", "q")
    ).select(
        "call_id",
        F.col("q.speaker_id").alias("speaker_id"),
        F.col("q.question").alias("question"),
        F.col("question_order").cast("int"),
    )


def store_rows(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(prepared accepted rows, winners)`` of a ``(path, written_at, body)`` frame."""
    prepared = prepare_calls(accepted_documents(parse_documents(documents)))
    return prepared, winning_documents(prepared)
