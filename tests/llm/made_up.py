"""Small made-up documents for the training-data operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    """Rows with extra columns whose names the operators use themselves."""
    rows = [(i, text, "en", "made-up", 0, "score") for i, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")


def words(first: int, last: int) -> str:
    return " ".join(f"w{i}" for i in range(first, last))


ODD = {1: None, 2: "", 3: " \t\n", 4: "é", 5: "x" * 300_000, 6: "same text", 7: "same text"}
