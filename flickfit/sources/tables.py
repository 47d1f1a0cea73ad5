"""Explicit schemas and readers for the stored tables.

Schemas are declared rather than inferred: a reader that sniffs types on a
sample breaks the day one file differs, and declaring them lets the scan
prune columns and push filters into Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

CATALOG_SCHEMA = T.StructType([
    T.StructField("movieId", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
])

TABLES = {
    "movie_ratings": RATINGS_SCHEMA,
    "movie_catalog": CATALOG_SCHEMA,
    "catalog_lines": LINES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "score_requests": REQUESTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table of ``folder`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movie_ratings")


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movie_catalog")


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_requests")
