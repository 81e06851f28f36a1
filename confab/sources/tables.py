"""Reading input and store tables kept as Parquet, with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from confab import schemas

ALL_SCHEMAS = {**schemas.INPUT_TABLES, **schemas.STORE_TABLES}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table stored as ``<folder>/<name>.parquet``, read with its declared schema."""
    reader = spark.read
    schema = ALL_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def file_path() -> Column:
    """The path of the file a row was read from, percent-escapes decoded (names carry spaces and accents)."""
    return F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], ALL_SCHEMAS[name])


def read_manifest_file(spark: SparkSession, path: str) -> DataFrame:
    """A manifest kept as a JSON array of call entries, read with the manifest schema.

    Every field is read as text, so a numeric id becomes its decimal digits.
    """
    return spark.read.schema(schemas.MANIFEST).option("multiLine", True).json(path)
