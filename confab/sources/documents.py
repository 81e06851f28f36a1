"""Call documents: one JSON object per file, parsed into typed nested rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from confab import schemas
from confab.functions.text import parse_json
from confab.sources.tables import file_path

_PARTICIPANTS = schemas.DOCUMENT["participants"].dataType.simpleString()
_SUMMARY = schemas.DOCUMENT["summary"].dataType.simpleString()
_QUESTIONS = schemas.DOCUMENT["questions"].dataType.simpleString()

DOCUMENT_FIELDS = [f.name for f in schemas.DOCUMENT.fields]


def _get(v: Column, field: str, type_: str) -> Column:
    return F.try_variant_get(v, f"$.{field}", type_)


def parse_documents(raw: DataFrame) -> DataFrame:
    """Parse ``(path, written_at, body)`` rows into typed call documents.

    ``corrupt`` is true when the body is not one JSON object; ``keys`` lists
    its top-level keys, sorted.  ``id`` keeps a JSON integer as its digits and
    a string as given.  Absent ``participants`` and ``questions`` become empty
    lists and an absent ``status`` becomes ``extracted``; a key present with
    JSON null stays NULL.  Unknown fields survive only in ``raw``.
    """
    v = parse_json("body")
    keys = F.json_object_keys("body")
    parsed = raw.select(
        "path",
        "written_at",
        F.col("body").alias("raw"),
        v.alias("_v"),
        keys.alias("_keys"),
    ).withColumn("corrupt", F.col("_v").isNull() | F.col("_keys").isNull())
    v = F.col("_v")

    def has(key: str) -> Column:
        return F.array_contains(F.col("_keys"), key)

    ok = ~F.col("corrupt")
    fields = {
        "id": _get(v, "id", "string"),
        "url": _get(v, "url", "string"),
        "share_url": _get(v, "share_url", "string"),
        "title": _get(v, "title", "string"),
        "date": _get(v, "date", "string"),
        "date_formatted": _get(v, "date_formatted", "string"),
        "duration": _get(v, "duration", "string"),
        "host_name": _get(v, "host_name", "string"),
        "company_domain": _get(v, "company_domain", "string"),
        "participants": F.when(has("participants"), _get(v, "participants", _PARTICIPANTS)).otherwise(
            F.array().cast(_PARTICIPANTS)
        ),
        "summary": _get(v, "summary", _SUMMARY),
        "questions": F.when(has("questions"), _get(v, "questions", _QUESTIONS)).otherwise(F.array().cast(_QUESTIONS)),
        "transcript_text": _get(v, "transcript_text", "string"),
        "extracted_at": _get(v, "extracted_at", "string"),
        "status": F.when(has("status"), _get(v, "status", "string")).otherwise(F.lit("extracted")),
    }
    id_type = F.schema_of_variant(F.try_variant_get(v, "$.id", "variant"))
    return parsed.select(
        "path",
        "written_at",
        "raw",
        "corrupt",
        F.when(ok, F.array_sort("_keys")).otherwise(F.array().cast("array<string>")).alias("keys"),
        *[F.when(ok, expr).alias(name) for name, expr in fields.items()],
        F.when(ok, id_type).alias("id_json_type"),
    )


def read_call_documents(documents: DataFrame) -> DataFrame:
    """Typed documents of a ``call_documents`` table (``path, written_at, body``)."""
    return parse_documents(documents.select("path", "written_at", "body")).drop("id_json_type")


def read_document_files(spark: SparkSession, folder: str, pattern: str = "*_final.json") -> DataFrame:
    """The ``(path, written_at, body)`` rows of document files below ``folder``, one per file.

    Files are read whole; ``written_at`` is the file's modification time.
    Spark skips names starting with ``_`` or ``.``, which a sanitised title can produce.
    """
    return (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .text(folder, wholetext=True)
        .select(
            file_path().alias("path"),
            F.col("_metadata.file_modification_time").alias("written_at"),
            F.col("value").alias("body"),
        )
    )
