"""Where jobs write their tables.

Every write goes to a fresh folder (``<root>/flickfit/<name>/<run>``), so a
job never overwrites or deletes anything, a failed attempt leaves only an
unread folder behind, and readers see a table only after its write
committed.  Reading a written table back also cuts the lineage, so later
plans start from Parquet instead of re-running the work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from flickfit.session import shared_dir

RUN_ID = uuid.uuid4().hex[:12]


class Workspace:
    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or shared_dir(spark)).rstrip("/") + "/flickfit"

    def new_path(self, name: str) -> str:
        return f"{self.root}/{name}/{RUN_ID}-{uuid.uuid4().hex[:8]}"

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        path = self.new_path(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it read back from Parquet."""
        path = self.save(df, name)
        return self.spark.read.schema(df.schema).parquet(path)
