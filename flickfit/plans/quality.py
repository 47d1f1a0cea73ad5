"""Data-quality jobs over the stored ratings and catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flickfit.functions.parsing import release_year
from flickfit.operators.latest import latest_per_key, newest_first
from flickfit.sources.lines import STAR_VALUES
from flickfit.sources.tables import read_catalog, read_ratings

# The quality rules, in report order.
QUALITY_RULES = ["null_rating", "nan_rating", "off_grid_rating", "null_movie",
                 "orphan_movie", "bad_timestamp", "exact_duplicate", "repeated_pair"]
# Genre values that mean "no genres".
NO_GENRES = ["", "(no genres listed)"]


def current_ratings(ratings: DataFrame) -> DataFrame:
    """The current rating of every (user, movie) pair.

    Rows with a NULL or NaN rating or a NULL movie are left out.  The newest
    row wins: greatest timestamp (NULL oldest), then greatest ``received_at``,
    then greatest rating, so replays and superseded re-ratings drop out.
    """
    usable = ratings.where(F.col("rating").isNotNull() & ~F.isnan("rating")
                           & F.col("movieId").isNotNull())
    priority = newest_first("timestamp") + [F.col("received_at"), F.col("rating")]
    return latest_per_key(usable, ["userId", "movieId"], priority, ["rating", "timestamp"])


def merge_delivered(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """Merge delivered ratings into the current ones, newest per pair.

    Greatest timestamp wins (a NULL stored timestamp is older than any); on
    equal timestamps a delivered row beats a stored one, and among delivered
    rows the greatest ``(source_file, line_no)`` wins.  Merging the same
    delivery again changes nothing.
    """
    stored = current.select("userId", "movieId", "rating", "timestamp",
                            F.lit(0).alias("_d"), F.lit("").alias("_f"), F.lit(0).cast("bigint").alias("_l"))
    new = delivered.select("userId", "movieId", "rating", "timestamp",
                           F.lit(1).alias("_d"), F.col("source_file").alias("_f"),
                           F.col("line_no").alias("_l"))
    both = stored.unionByName(new)
    priority = newest_first("timestamp") + [F.col("_d"), F.col("_f"), F.col("_l")]
    return latest_per_key(both, ["userId", "movieId"], priority, ["rating", "timestamp"])


def quality_report(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(rule, n_rows)``: rows of the ratings log breaking each rule."""
    known = catalog.select(F.col("movieId").alias("_cat")).distinct().withColumn("_known", F.lit(True))
    flagged = ratings.join(known, ratings.movieId == known._cat, "left")
    rating_ok = F.col("rating").isNotNull() & ~F.isnan("rating")
    row_rules = flagged.agg(
        F.count_if(F.col("rating").isNull()).alias("null_rating"),
        F.count_if(F.isnan("rating")).alias("nan_rating"),
        F.count_if(rating_ok & ~F.col("rating").isin(STAR_VALUES)).alias("off_grid_rating"),
        F.count_if(F.col("movieId").isNull()).alias("null_movie"),
        F.count_if(F.col("movieId").isNotNull() & F.col("_known").isNull()).alias("orphan_movie"),
        F.count_if(F.col("timestamp").isNull() | (F.col("timestamp") <= 0)
                   | (F.col("timestamp") > F.unix_seconds("received_at"))).alias("bad_timestamp"),
    )
    dup = (ratings.groupBy(*ratings.columns).agg(F.count(F.lit(1)).alias("c"))
           .agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("exact_duplicate")))
    pairs = (ratings.groupBy("userId", "movieId").agg(F.count(F.lit(1)).alias("c"))
             .agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("repeated_pair")))
    out = None
    for frame, rules in ((row_rules, QUALITY_RULES[:6]), (dup, ["exact_duplicate"]),
                         (pairs, ["repeated_pair"])):
        part = frame.select(F.explode(F.array(*[
            F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("n_rows")) for r in rules
        ])).alias("s")).select("s.*")
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------ query jobs

def latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Current rating per (user, movie): replays and superseded re-ratings dropped."""
    return current_ratings(read_ratings(spark, folder))


def rating_quality_report(spark, folder):
    """Rows of the ratings log breaking each of the eight quality rules."""
    return quality_report(read_ratings(spark, folder), read_catalog(spark, folder))


def orphan_ratings(spark, folder):
    """Ratings whose (non-NULL) movie is not in the catalogue, all columns."""
    ratings = read_ratings(spark, folder)
    ids = read_catalog(spark, folder).select("movieId")
    return ratings.where(F.col("movieId").isNotNull()).join(ids, "movieId", "left_anti") \
        .select(*ratings.columns)


def catalog_issues(spark, folder):
    """Catalogue titles without a readable release year or without genres."""
    cat = read_catalog(spark, folder)
    no_year = cat.where(release_year("title").isNull()).select(
        "movieId", F.lit("no_year").alias("issue"), "title", "genres")
    no_genres = cat.where(F.col("genres").isNull() | F.col("genres").isin(NO_GENRES)).select(
        "movieId", F.lit("no_genres").alias("issue"), "title", "genres")
    return no_year.unionByName(no_genres)


# ------------------------------------------------------- reference SQL

LATEST_RATINGS_SQL = """
SELECT userId, movieId, rating, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId
    ORDER BY ("timestamp" IS NOT NULL) DESC, "timestamp" DESC, received_at DESC, rating DESC) AS rn
  FROM movie_ratings
  WHERE rating IS NOT NULL AND NOT isnan(rating) AND movieId IS NOT NULL)
WHERE rn = 1
"""
ORPHAN_RATINGS_SQL = """
SELECT * FROM movie_ratings r
WHERE r.movieId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movie_catalog c WHERE c.movieId = r.movieId)
"""
CATALOG_ISSUES_SQL = """
SELECT movieId, 'no_year' AS issue, title, genres FROM movie_catalog
WHERE NOT (coalesce(length(title) >= 5
               AND regexp_full_match(substr(title, length(title) - 4, 4), '[0-9]{4}'), false))
UNION ALL
SELECT movieId, 'no_genres', title, genres FROM movie_catalog
WHERE genres IS NULL OR genres IN ('', '(no genres listed)')
"""
RATING_QUALITY_REPORT_SQL = """
WITH r AS (SELECT * FROM movie_ratings)
SELECT 'null_rating' AS rule, count(*) FILTER (WHERE rating IS NULL) AS n_rows FROM r
UNION ALL SELECT 'nan_rating', count(*) FILTER (WHERE isnan(rating)) FROM r
UNION ALL SELECT 'off_grid_rating', count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating)
  AND rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) FROM r
UNION ALL SELECT 'null_movie', count(*) FILTER (WHERE movieId IS NULL) FROM r
UNION ALL SELECT 'orphan_movie', count(*) FILTER (WHERE movieId IS NOT NULL
  AND movieId NOT IN (SELECT movieId FROM movie_catalog)) FROM r
UNION ALL SELECT 'bad_timestamp', count(*) FILTER (WHERE "timestamp" IS NULL OR "timestamp" <= 0
  OR "timestamp" > epoch(received_at)) FROM r
UNION ALL SELECT 'exact_duplicate', coalesce(sum(c - 1), 0) FROM (
  SELECT count(*) AS c FROM r GROUP BY userId, movieId, rating, "timestamp", received_at)
UNION ALL SELECT 'repeated_pair', coalesce(sum(c - 1), 0) FROM (
  SELECT count(*) AS c FROM r GROUP BY userId, movieId)
"""
