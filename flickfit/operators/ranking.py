"""Global row numbers without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row into
one task.  Here the rows are range-partitioned by the order, checkpointed
(so partition boundaries are fixed and recomputation cannot move a row),
counted per partition, and numbered within each partition plus the count of
all earlier partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1, 2, ... in the total ``order`` (ties broken by the
    caller's order columns)."""
    ordered = df.orderBy(*order).checkpoint(eager=True)
    with_pid = ordered.withColumn("_pid", F.spark_partition_id())
    counts = with_pid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    # one row per partition: a bounded table
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    return (with_pid.withColumn("_local", local)
            .join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint"))
            .drop("_pid", "_local", "_off"))
