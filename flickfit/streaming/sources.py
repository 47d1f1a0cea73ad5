"""Streaming reads of stored tables and delivery folders."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from flickfit.sources.delivery_store import path_exists
from flickfit.sources.tables import TABLES, table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a stream of arriving Parquet files.

    A table stored as a folder is watched as it is; a table stored as one
    file is watched through its parent folder with a file-name filter.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path_exists(spark, path) and not _is_dir(spark, path):
        return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))
    return reader.parquet(path)
