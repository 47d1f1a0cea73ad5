"""Loading raw deliveries: parse, validate, quarantine, store and merge."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flickfit.operators.enrich import enrich
from flickfit.operators.latest import latest_per_key
from flickfit.plans.quality import current_ratings, merge_delivered
from flickfit.plans.workspace import Workspace
from flickfit.session import shared_dir
from flickfit.sources.delivery_store import DeliveryStore
from flickfit.sources.lines import (
    parse_catalog_lines, parse_rating_lines, read_text_delivery, validate_catalog_lines, validate_rating_lines,
)
from flickfit.sources.tables import read_catalog, read_ratings, read_table

RATING_STORE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("reason", T.StringType()),
])
VALID_COLUMNS = ["source_file", "line_no", "userId", "movieId", "rating", "timestamp"]


def checked_rating_lines(lines: DataFrame) -> DataFrame:
    """Rating lines with parsed fields, the rejection reason and ``status``."""
    checked = validate_rating_lines(lines)
    status = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    return checked.select(*RATING_STORE_SCHEMA.fieldNames(), status.alias("status"))


def rating_store(spark: SparkSession, root: str) -> DeliveryStore:
    return DeliveryStore(spark, root, RATING_STORE_SCHEMA)


def ingest_rating_lines(spark: SparkSession, lines: DataFrame, root: str) -> DeliveryStore:
    """Load the delivery files of ``lines`` into the rating store at ``root``.

    Files already in the store are skipped, so a rerun adds nothing twice.
    """
    store = rating_store(spark, root)
    store.load(checked_rating_lines(lines))
    return store


def stored_valid(store: DeliveryStore) -> DataFrame:
    return store.lines().where(F.col("status") == "valid").select(*VALID_COLUMNS)


def stored_rejected(store: DeliveryStore) -> DataFrame:
    return store.lines().where(F.col("status") == "rejected").select(
        "source_file", "line_no", "line", "reason")


def default_store_root(spark: SparkSession, folder: str, name: str) -> str:
    """A store folder below the shared folder, one per input folder."""
    tag = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/flickfit/stores/{name}-{tag}"


def load_rating_files(spark: SparkSession, path: str, catalog: DataFrame) -> DataFrame:
    """Load raw ``::`` ratings files of any size; written as a table.

    One row per line that is not blank, with its file and number, the fields as
    :func:`parse_rating_lines` reads them, and the catalogue's title and genres
    (NULL for an unknown movie)."""
    rated = parse_rating_lines(read_text_delivery(spark, path))
    return Workspace(spark).write(enrich(rated, catalog), "loaded_ratings")


# ------------------------------------------------------------ query jobs

def parse_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed fields of every non-blank rating delivery line."""
    return parse_rating_lines(read_table(spark, folder, "rating_lines"))


def parse_movies(spark, folder):
    """movieId, title and genres of every catalogue delivery line."""
    return parse_catalog_lines(read_table(spark, folder, "catalog_lines"))


def _rating_store_for(spark, folder) -> DeliveryStore:
    root = default_store_root(spark, folder, "ratings")
    return ingest_rating_lines(spark, read_table(spark, folder, "rating_lines"), root)


def ingest_rating_delivery(spark, folder):
    """Load the rating deliveries into the store; returns the valid lines."""
    return stored_valid(_rating_store_for(spark, folder))


def rejected_rating_lines(spark, folder):
    """Every rating delivery line that fails validation, with its reason."""
    return stored_rejected(_rating_store_for(spark, folder))


def upsert_ratings(spark, folder):
    """Current ratings merged with the valid delivered ratings, newest per
    pair; written as a table."""
    current = current_ratings(read_ratings(spark, folder))
    delivered = stored_valid(_rating_store_for(spark, folder))
    return Workspace(spark).write(merge_delivered(current, delivered), "merged_ratings")


def merge_catalog(catalog: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(merged catalogue, quarantined lines)`` for a catalogue delivery.

    For every id with valid lines the last line (greatest source_file, then
    line_no) replaces the catalogue row or adds one; other rows stay.
    """
    checked = validate_catalog_lines(lines)
    valid = checked.where(F.col("reason").isNull())
    quarantine = checked.where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "line", "reason")
    updates = latest_per_key(valid, ["movieId"], [F.col("source_file"), F.col("line_no")],
                             ["title", "genres"])
    kept = catalog.select("movieId", "title", "genres").join(
        updates.select("movieId"), "movieId", "left_anti")
    return kept.unionByName(updates.select("movieId", "title", "genres")), quarantine


def ingest_catalog_delivery(spark, folder):
    """Merge the catalogue delivery into the catalogue; the merged catalogue
    and the quarantined lines are written as tables."""
    merged, quarantine = merge_catalog(read_catalog(spark, folder),
                                       read_table(spark, folder, "catalog_lines"))
    ws = Workspace(spark)
    ws.save(quarantine, "catalog_quarantine")
    return ws.write(merged, "merged_catalog")


# ------------------------------------------------------- reference SQL

_RATING_FIELDS = r"""
WITH f AS (
  SELECT source_file, line_no, line, regexp_split_to_array(line, '::|\t') AS parts FROM rating_lines
), t AS (
  SELECT *, [regexp_replace(coalesce(parts[i], ''), '^[ \t\r]+|[ \t\r]+$', '', 'g') FOR i IN range(1, 5)] AS fx,
         len(parts) AS n_fields, regexp_full_match(line, '\s*') AS blank
  FROM f
), p AS (
  SELECT source_file, line_no, line, n_fields, blank,
    CASE WHEN regexp_full_match(fx[1], '-?[0-9]+') THEN TRY_CAST(fx[1] AS BIGINT) END AS userId,
    CASE WHEN regexp_full_match(fx[2], '-?[0-9]+') THEN TRY_CAST(fx[2] AS BIGINT) END AS movieId,
    CASE WHEN regexp_full_match(fx[3], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(fx[3] AS DOUBLE) END
      AS rating,
    CASE WHEN regexp_full_match(fx[4], '-?[0-9]+') THEN TRY_CAST(fx[4] AS BIGINT) END AS "timestamp"
  FROM t
), checked AS (
  SELECT *, CASE
    WHEN blank THEN 'blank'
    WHEN n_fields <> 4 THEN 'fields'
    WHEN userId IS NULL OR movieId IS NULL OR rating IS NULL OR "timestamp" IS NULL THEN 'number'
    WHEN userId <= 0 OR movieId <= 0 OR "timestamp" <= 0
      OR rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'range' END AS reason
  FROM p
)
"""
PARSE_RATINGS_SQL = _RATING_FIELDS + """
SELECT source_file, line_no, userId, movieId, rating, "timestamp" FROM checked WHERE NOT blank
"""
INGEST_RATING_DELIVERY_SQL = _RATING_FIELDS + """
SELECT source_file, line_no, userId, movieId, rating, "timestamp" FROM checked WHERE reason IS NULL
"""
REJECTED_RATING_LINES_SQL = _RATING_FIELDS + """
SELECT source_file, line_no, line, reason FROM checked WHERE reason IS NOT NULL
"""
_CATALOG_FIELDS = r"""
WITH a AS (
  SELECT source_file, line_no, line, strpos(line, '::') AS p1,
         (length(line) - length(replace(line, '::', ''))) // 2 AS n_sep
  FROM catalog_lines
), b AS (
  SELECT *, CASE WHEN p1 = 0 THEN line ELSE substr(line, 1, p1 - 1) END AS first,
         CASE WHEN p1 = 0 THEN NULL ELSE substr(line, p1 + 2) END AS rest
  FROM a
), c AS (
  SELECT *, strpos(rest, '::') AS p2 FROM b
), parsed AS (
  SELECT source_file, line_no, line, n_sep,
    CASE WHEN regexp_full_match(regexp_replace(first, '^\s+|\s+$', '', 'g'), '-?[0-9]+')
         THEN TRY_CAST(regexp_replace(first, '^\s+|\s+$', '', 'g') AS BIGINT) END AS movieId,
    CASE WHEN rest IS NULL THEN '' WHEN p2 = 0 THEN rest ELSE substr(rest, 1, p2 - 1) END AS title,
    CASE WHEN rest IS NULL OR p2 = 0 THEN '' ELSE substr(rest, p2 + 2) END AS genres
  FROM c
)
"""
PARSE_MOVIES_SQL = _CATALOG_FIELDS + "SELECT source_file, line_no, movieId, title, genres FROM parsed"
INGEST_CATALOG_DELIVERY_SQL = _CATALOG_FIELDS + """
, upd AS (
  SELECT movieId, title, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY source_file DESC, line_no DESC) AS rn
    FROM parsed WHERE n_sep = 2 AND movieId > 0)
  WHERE rn = 1
)
SELECT movieId, title, genres FROM movie_catalog WHERE movieId NOT IN (SELECT movieId FROM upd)
UNION ALL SELECT movieId, title, genres FROM upd
"""
UPSERT_RATINGS_SQL = _RATING_FIELDS + """
, cur AS (
  SELECT userId, movieId, rating, "timestamp" FROM (
    SELECT *, row_number() OVER (PARTITION BY userId, movieId
      ORDER BY ("timestamp" IS NOT NULL) DESC, "timestamp" DESC, received_at DESC, rating DESC) AS rn
    FROM movie_ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND movieId IS NOT NULL)
  WHERE rn = 1
), both_sides AS (
  SELECT userId, movieId, rating, "timestamp", 0 AS d, '' AS f, 0 AS l FROM cur
  UNION ALL
  SELECT userId, movieId, rating, "timestamp", 1, source_file, line_no FROM checked WHERE reason IS NULL
)
SELECT userId, movieId, rating, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId
    ORDER BY ("timestamp" IS NOT NULL) DESC, "timestamp" DESC, d DESC, f DESC, l DESC) AS rn
  FROM both_sides)
WHERE rn = 1
"""
