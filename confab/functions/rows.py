"""Row selection helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds, deciding once per row.

    A plain ``filter`` over columns computed by costly expressions (JSON
    parsing, regex extraction over whole pages) is pushed below the
    projection that computed them and repeats that work for every column the
    condition reads.  Emitting each row through a zero- or one-element
    ``inline`` keeps the decision in the projection, so the work is done once.
    """
    return df.select(F.inline(F.when(cond, F.array(F.struct(*[F.col(c) for c in df.columns])))))
