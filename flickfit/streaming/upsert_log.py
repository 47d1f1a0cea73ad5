"""A sink for updated aggregates: an append-only log of per-key updates.

A streaming aggregation in ``update`` mode emits, per micro-batch, the new
value of every key it touched.  ``foreachBatch`` appends those rows tagged
with the batch id; the current table is the row with the greatest batch id
per key.  A micro-batch replayed after a restart appends identical rows
under the same id, so reading stays exactly-once without deleting anything.

Updates that may arrive out of order carry a column ``_order``; then the row
with its greatest value is the current one, whichever batch brought it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flickfit.operators.latest import latest_per_key
from flickfit.sources.delivery_store import path_exists

ORDER = "_order"


def append_updates(path: str):
    """A ``foreachBatch`` function appending a batch's updated rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")) \
            .write.mode("append").parquet(path)
    return write


def current_view(spark: SparkSession, path: str, keys: list[str], schema) -> DataFrame:
    """The current row per key."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(path)
    payload = [c for c in schema.fieldNames() if c not in keys]
    newest = F.col(ORDER if ORDER in log.columns else "_batch")
    return latest_per_key(log, keys, [newest], payload).select(*schema.fieldNames())
