"""Reading the input tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from confab.session import work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(frame: DataFrame, name: str) -> DataFrame:
    """The frame written once to the shared work folder and read back.

    Later steps then neither repeat its work nor depend on the executors that did it.
    """
    path = work_dir(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def fold(key: Column, folds: int) -> Column:
    """A stable fold number, the CRC-32 of the key as text modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """The rows with ``position``, their place from 0 within their ``group`` (a struct), and the ``part`` they lie in.

    Rows are dealt out by ranges of the order, so a group of any size takes
    several tasks; each part then adds what earlier parts hold of its groups.
    """
    keys = [F.col(group), *(F.col(name) for name in order)]
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    dealt = saved(dealt.withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()), "sorted")
    counts = dealt.groupBy("part", group).agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")
    return dealt.join(counts.select("part", group, shift.alias("shift")), ["part", group]).withColumn("position", F.col("row") + F.col("shift")).drop("row", "shift")
