"""Keeping the newest row per key.

``max`` over a struct compares its fields in order, so one grouped
aggregate (partially aggregated on every task, hence safe for a key that
holds a large share of the rows) picks the winning row per key without a
window or a sort.  Priority fields are made NULL-free so that NULLs order
explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_first(c: str) -> list[Column]:
    """Priority fields for a column where a NULL is older than any value."""
    return [F.col(c).isNotNull(), F.coalesce(F.col(c).cast("long"), F.lit(0).cast("long"))]


def latest_per_key(df: DataFrame, keys: list[str], priority: list[Column],
                   payload: list[str]) -> DataFrame:
    """One row per ``keys``: the payload of the row with the greatest priority."""
    packed = F.struct(*[p.alias(f"_p{i}") for i, p in enumerate(priority)],
                      *[F.col(c).alias(c) for c in payload])
    return (df.groupBy(*keys).agg(F.max(packed).alias("_w"))
            .select(*keys, *[F.col("_w")[c].alias(c) for c in payload]))
