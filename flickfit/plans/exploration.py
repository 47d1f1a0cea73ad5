"""Profiling the ratings: counts, distributions, popularity and trends.

Unless stated otherwise these jobs read the training rows of the split
(repeats included), as the analysis they support looks only at training
data.  Genre-level results use the genre-exploded training rows, so their
counts sum to more than the number of ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flickfit.functions.parsing import release_year as year_of
from flickfit.operators.densify import densify
from flickfit.operators.enrich import enrich, explode_genres as explode
from flickfit.operators.histogram import histogram
from flickfit.operators.profile import (
    approx_column_summary as approx_profile, approx_distinct_counts as approx_distinct,
    column_summary as exact_profile, distinct_counts as exact_distinct,
)
from flickfit.operators.quantiles import quantiles
from flickfit.operators.ranking import global_row_number
from flickfit.operators.smoothing import loess, loess_band
from flickfit.operators.split import QUARTILES, valid_ratings
from flickfit.plans import models
from flickfit.plans.dataset import SPLIT_COLUMNS, TRAINING_SPLIT_SQL, split_for
from flickfit.plans.workspace import Workspace
from flickfit.sources.tables import read_catalog, read_ratings

# The genres the selected trend shows by default.
TREND_GENRES = ["War", "Sci-Fi", "Animation", "Western"]
TREND_AFTER = 1930
TREND_POINTS = 80
TOP_K = 10
PREVIEW_ROWS = 6


def _train(spark, folder) -> DataFrame:
    return split_for(spark, folder).train


def _train_x(spark, folder) -> DataFrame:
    return split_for(spark, folder).train_exploded


# ------------------------------------------------------- inputs and split

def enrich_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating with its catalogue title and genres (left join)."""
    ratings = read_ratings(spark, folder).select("userId", "movieId", "rating", "timestamp")
    return enrich(ratings, read_catalog(spark, folder))


def release_year(spark, folder):
    """Release year of each catalogue title from the ``(YYYY)`` at its end."""
    cat = read_catalog(spark, folder)
    return cat.select("movieId", "title", year_of("title").alias("year"))


def explode_genres(spark, folder):
    """One rating row per genre of the rated movie."""
    return explode(enrich_ratings(spark, folder)).select("userId", "movieId", "rating", "genres")


def rating_quartile_breaks(spark, folder):
    """The 0/25/50/75/100% quantiles of the valid ratings (exact, linear
    interpolation); they define the strata of the holdout."""
    valid = valid_ratings(read_ratings(spark, folder))
    values = quantiles(valid, "rating", QUARTILES)
    return spark.createDataFrame(list(zip(QUARTILES, values)), "prob double, value double")


def stratified_holdout(spark, folder):
    """Every valid rating with its stratum and whether it is held out."""
    return split_for(spark, folder).rows.select(
        "userId", "movieId", "rating", "timestamp", "stratum", "held_out")


def holdout_strata(spark, folder):
    """Audit of the holdout: per stratum its rating bounds, its rows, how many
    of them should be held out and how many are."""
    st = split_for(spark, folder)
    interior = F.array(*[F.lit(float(b)) for b in sorted(set(st.breaks))[1:-1]]).cast("array<double>")
    counts = st.rows.groupBy("stratum").agg(F.count("*").alias("n"), F.count_if("held_out").alias("n_held_out"))
    place = F.col("stratum").cast("int")
    return counts.select(
        F.col("stratum").cast("bigint").alias("stratum"), F.get(interior, place - 1).alias("lower"),
        F.get(interior, place).alias("upper"), "n", F.expr("(n + 9) div 10").alias("quota"), "n_held_out")


def warm_validation(spark, folder):
    """Held-out ratings whose movie and user both occur in the first-draw
    training rows."""
    rows = split_for(spark, folder).rows
    return rows.where(F.col("held_out") & (F.col("split") == "validation")).select(
        "userId", "movieId", "rating", "timestamp")


def cold_start_rows(spark, folder):
    """Held-out ratings with an unseen user or movie; they go back to training."""
    rows = split_for(spark, folder).rows
    return rows.where(F.col("held_out") & (F.col("split") == "train")).select(
        "userId", "movieId", "rating", "timestamp")


def train_validation_split(spark, folder):
    """Training and validation rows with title, genres, year and ``split``."""
    return split_for(spark, folder).rows.select(*SPLIT_COLUMNS, "split")


def unlabelled_validation(spark, folder):
    """The scoring input: validation rows without the rating."""
    return split_for(spark, folder).unlabelled


def observation_counts(spark, folder):
    """Training, validation and total rows."""
    rows = split_for(spark, folder).rows
    return rows.agg(F.count_if(F.col("split") == "train").alias("n_train"),
                    F.count_if(F.col("split") == "validation").alias("n_validation"),
                    F.count(F.lit(1)).alias("n_total"))


# ------------------------------------------------------------- profiling

def distinct_counts(spark, folder):
    """Distinct users and movies in training (a NULL movie counts once)."""
    return exact_distinct(_train(spark, folder), {"n_users": "userId", "n_movies": "movieId"})


def approx_distinct_counts(spark, folder):
    """HyperLogLog estimates of the distinct users and movies in training."""
    return approx_distinct(_train(spark, folder), {"est_users": "userId", "est_movies": "movieId"})


def distinct_ratings(spark, folder):
    """The rating values in use in training."""
    return _train(spark, folder).select("rating").distinct()


def rating_distribution(spark, folder):
    """Training rows per rating value, zero ratings left out."""
    return (_train(spark, folder).where(F.col("rating") != 0)
            .groupBy("rating").agg(F.count(F.lit(1)).alias("n")))


def preview_train(spark, folder):
    """The first six training rows by user, movie, timestamp and rating."""
    order = [F.col(c).asc_nulls_first() for c in ("userId", "movieId", "timestamp", "rating")]
    return _train(spark, folder).orderBy(*order).limit(PREVIEW_ROWS)


def preview_exploded(spark, folder):
    """The first six genre-exploded training rows by user, movie, genre,
    timestamp and rating."""
    order = [F.col(c).asc_nulls_first()
             for c in ("userId", "movieId", "genres", "timestamp", "rating")]
    return _train_x(spark, folder).select(*SPLIT_COLUMNS).orderBy(*order).limit(PREVIEW_ROWS)


def column_summary(spark, folder):
    """Count, NULLs, min, exact quartiles, mean and max of every training column."""
    return exact_profile(_train(spark, folder))


def approx_column_summary(spark, folder):
    """As column_summary with approximate quartiles, in one pass."""
    return approx_profile(_train(spark, folder))


# ------------------------------------------------------------ popularity

def _movie_counts(spark, folder) -> DataFrame:
    return (_train(spark, folder).groupBy("movieId", "title")
            .agg(F.count(F.lit(1)).alias("n")))


def movie_popularity(spark, folder):
    """Training ratings per movie, ranked most rated first."""
    order = [F.col("n").desc(), F.col("movieId").asc_nulls_last()]
    return global_row_number(_movie_counts(spark, folder), order).select(
        "movieId", "title", "n", "rank")


def top_movies(spark, folder):
    """The ten most-rated training movies (a top-k, not a full sort)."""
    order = [F.col("n").desc(), F.col("movieId").asc_nulls_last()]
    top = _movie_counts(spark, folder).orderBy(*order).limit(TOP_K)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def genre_counts(spark, folder):
    """Exploded training rows per genre, ranked most frequent first."""
    counts = _train_x(spark, folder).groupBy("genres").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("genres").asc_nulls_last()]
    return global_row_number(counts, order).select("genres", "n", "rank")


def movie_activity(spark, folder):
    """Training ratings per movie."""
    return _train(spark, folder).groupBy("movieId").agg(F.count(F.lit(1)).alias("n"))


def user_activity(spark, folder):
    """Training ratings per user."""
    return _train(spark, folder).groupBy("userId").agg(F.count(F.lit(1)).alias("n"))


def movie_activity_histogram(spark, folder):
    """Histogram of log10(ratings per movie), 30 bins."""
    return histogram(movie_activity(spark, folder), "n", 30, log10=True)


def user_activity_histogram(spark, folder):
    """Histogram of log10(ratings per user), 30 bins."""
    return histogram(user_activity(spark, folder), "n", 30, log10=True)


def movie_effect_histogram(spark, folder):
    """Histogram of the unregularised movie effects, 20 bins."""
    return histogram(models.movie_effects(spark, folder), "effect", 20)


def user_effect_histogram(spark, folder):
    """Histogram of the unregularised user effects, 30 bins."""
    return histogram(models.user_effects(spark, folder), "effect", 30)


# ---------------------------------------------------------------- trends

def genre_year_counts(spark, folder):
    """Exploded training rows per release year and genre, complete rows only.

    The counts are stored once; the jobs below read them several times."""
    st = split_for(spark, folder)
    if "genre_year_counts" not in st.memo:
        texts = st.train.dropna(how="any").groupBy("year", "genres").agg(F.count("*").alias("_n"))
        counts = explode(texts).groupBy("year", "genres").agg(F.sum("_n").alias("n"))
        st.memo["genre_year_counts"] = Workspace(spark).write(counts, "genre_year_counts")
    return st.memo["genre_year_counts"]


def genre_levels(spark, folder):
    """The genres of the year-by-genre table, numbered in code-point order."""
    levels = genre_year_counts(spark, folder).select("genres").distinct()
    return global_row_number(levels, [F.col("genres").asc()], "level")


def genre_year_dense(spark, folder):
    """Year-by-genre counts over every year in range, absent pairs zero."""
    return densify(genre_year_counts(spark, folder), fill_periods=True)


def genre_year_dense_observed(spark, folder):
    """Year-by-genre counts over the observed years only, absent genres zero."""
    return densify(genre_year_counts(spark, folder), fill_periods=False)


def genre_trend_all(spark, folder):
    """Dense yearly counts per genre for movies released after 1930."""
    return genre_year_dense(spark, folder).where(F.col("year") > TREND_AFTER)


def genre_trend_selected(spark, folder, genres=None):
    """Dense yearly counts after 1930 for War, Sci-Fi, Animation and Western."""
    chosen = list(genres) if genres is not None else TREND_GENRES
    return genre_trend_all(spark, folder).where(F.col("genres").isin(chosen))


def rating_by_year(spark, folder):
    """Mean training rating per release year (unexploded)."""
    return _train(spark, folder).groupBy("year").agg(F.avg("rating").alias("avg_rating"))


def rating_trend_smooth(spark, folder):
    """Local quadratic fit (span 0.75) through the yearly mean ratings."""
    points = rating_by_year(spark, folder).where(F.col("year").isNotNull())
    return loess(points, "year", "avg_rating", 0.75)


def rating_trend_band(spark, folder):
    """The smoothed yearly trend with a pointwise 95% band."""
    points = rating_by_year(spark, folder).where(F.col("year").isNotNull())
    return loess_band(points, "year", "avg_rating", 0.75)


def genre_rating_trends(spark, folder):
    """For every genre, the smoothed mean rating of its titles by release year
    with a 95% band, at 80 places from its first to its last year."""
    texts = _train(spark, folder).where("year is not null").groupBy("year", "genres").agg(
        F.sum("rating").alias("_s"), F.count("*").alias("_n"))
    points = explode(texts).groupBy("genres", "year").agg((F.sum("_s") / F.sum("_n")).alias("avg_rating"))
    return loess_band(points, "year", "avg_rating", 0.75, by=["genres"], grid=TREND_POINTS)


def genre_rating_stats(spark, folder):
    """Per genre: count, mean rating, standard error and mean -/+ 2 se,
    ranked by ascending mean."""
    stats = (_train_x(spark, folder).groupBy("genres")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg"),
                  F.stddev_samp("rating").alias("_sd")))
    se = F.when(F.col("n") > 1, F.col("_sd") / F.sqrt("n"))
    stats = stats.select("genres", "n", "avg", se.alias("se"))
    stats = stats.withColumn("lower", F.col("avg") - 2 * F.col("se")) \
                 .withColumn("upper", F.col("avg") + 2 * F.col("se"))
    order = [F.col("avg").asc(), F.col("genres").asc_nulls_last()]
    return global_row_number(stats, order).select(
        "genres", "n", "avg", "se", "lower", "upper", "rank")


# ------------------------------------------------------- reference SQL
# DuckDB statements stating what the jobs above return; split-based ones
# extend the split prefix.

ENRICH_RATINGS_SQL = """
SELECT r.userId, r.movieId, r.rating, r."timestamp", c.title, c.genres
FROM movie_ratings r LEFT JOIN movie_catalog c ON r.movieId = c.movieId
"""
RELEASE_YEAR_SQL = """
SELECT movieId, title,
  CASE WHEN length(title) >= 5 AND regexp_full_match(substr(title, length(title) - 4, 4), '[0-9]{4}')
       THEN CAST(substr(title, length(title) - 4, 4) AS INTEGER) END AS year
FROM movie_catalog
"""
EXPLODE_GENRES_SQL = """
SELECT r.userId, r.movieId, r.rating,
  unnest(CASE WHEN c.genres IS NULL THEN [NULL::VARCHAR] ELSE string_split(c.genres, '|') END) AS genres
FROM movie_ratings r LEFT JOIN movie_catalog c ON r.movieId = c.movieId
"""
DISTINCT_COUNTS_SQL = TRAINING_SPLIT_SQL + """
SELECT count(DISTINCT userId) + max(CASE WHEN userId IS NULL THEN 1 ELSE 0 END) AS n_users,
       count(DISTINCT movieId) + max(CASE WHEN movieId IS NULL THEN 1 ELSE 0 END) AS n_movies
FROM train
"""
DISTINCT_RATINGS_SQL = TRAINING_SPLIT_SQL + "SELECT DISTINCT rating FROM train"
RATING_DISTRIBUTION_SQL = TRAINING_SPLIT_SQL + """
SELECT rating, count(*) AS n FROM train WHERE rating <> 0 GROUP BY rating
"""
PREVIEW_TRAIN_SQL = TRAINING_SPLIT_SQL + """
SELECT * FROM train
ORDER BY userId NULLS FIRST, movieId NULLS FIRST, "timestamp" NULLS FIRST, rating NULLS FIRST LIMIT 6
"""
PREVIEW_EXPLODED_SQL = TRAINING_SPLIT_SQL + """
SELECT * FROM train_x
ORDER BY userId NULLS FIRST, movieId NULLS FIRST, genres NULLS FIRST, "timestamp" NULLS FIRST,
         rating NULLS FIRST LIMIT 6
"""
MOVIE_POPULARITY_SQL = TRAINING_SPLIT_SQL + """
SELECT movieId, title, n, row_number() OVER (ORDER BY n DESC, movieId ASC NULLS LAST) AS rank
FROM (SELECT movieId, title, count(*) AS n FROM train GROUP BY movieId, title)
"""
TOP_MOVIES_SQL = TRAINING_SPLIT_SQL + """
SELECT * FROM (
  SELECT movieId, title, n, row_number() OVER (ORDER BY n DESC, movieId ASC NULLS LAST) AS rank
  FROM (SELECT movieId, title, count(*) AS n FROM train GROUP BY movieId, title))
WHERE rank <= 10
"""
GENRE_COUNTS_SQL = TRAINING_SPLIT_SQL + """
SELECT genres, n, row_number() OVER (ORDER BY n DESC, genres ASC NULLS LAST) AS rank
FROM (SELECT genres, count(*) AS n FROM train_x GROUP BY genres)
"""
MOVIE_ACTIVITY_SQL = TRAINING_SPLIT_SQL + "SELECT movieId, count(*) AS n FROM train GROUP BY movieId"
USER_ACTIVITY_SQL = TRAINING_SPLIT_SQL + "SELECT userId, count(*) AS n FROM train GROUP BY userId"
_GENRE_YEAR = """, gy AS (
  SELECT year, genres, count(*) AS n FROM train_x
  WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND "timestamp" IS NOT NULL
    AND title IS NOT NULL AND genres IS NOT NULL AND year IS NOT NULL
  GROUP BY year, genres
), dense AS (
  SELECT y.year, g.genres, coalesce(gy.n, 0) AS n
  FROM (SELECT CAST(unnest(range((SELECT min(year) FROM gy), (SELECT max(year) FROM gy) + 1)) AS INTEGER) AS year) y
  CROSS JOIN (SELECT DISTINCT genres FROM gy) g
  LEFT JOIN gy ON gy.year = y.year AND gy.genres = g.genres
)
"""
GENRE_YEAR_COUNTS_SQL = TRAINING_SPLIT_SQL + _GENRE_YEAR + "SELECT * FROM gy"
GENRE_LEVELS_SQL = TRAINING_SPLIT_SQL + _GENRE_YEAR + """
SELECT genres, row_number() OVER (ORDER BY genres COLLATE "binary") AS level
FROM (SELECT DISTINCT genres FROM gy)
"""
GENRE_YEAR_DENSE_SQL = TRAINING_SPLIT_SQL + _GENRE_YEAR + "SELECT * FROM dense"
GENRE_YEAR_DENSE_OBSERVED_SQL = TRAINING_SPLIT_SQL + _GENRE_YEAR + """
SELECT y.year, g.genres, coalesce(gy.n, 0) AS n
FROM (SELECT DISTINCT year FROM gy) y CROSS JOIN (SELECT DISTINCT genres FROM gy) g
LEFT JOIN gy ON gy.year = y.year AND gy.genres = g.genres
"""
GENRE_TREND_ALL_SQL = TRAINING_SPLIT_SQL + _GENRE_YEAR + "SELECT * FROM dense WHERE year > 1930"
GENRE_TREND_SELECTED_SQL = TRAINING_SPLIT_SQL + _GENRE_YEAR + """
SELECT * FROM dense WHERE year > 1930 AND genres IN ('War', 'Sci-Fi', 'Animation', 'Western')
"""
RATING_BY_YEAR_SQL = TRAINING_SPLIT_SQL + "SELECT year, avg(rating) AS avg_rating FROM train GROUP BY year"
GENRE_RATING_STATS_SQL = TRAINING_SPLIT_SQL + """
, s AS (
  SELECT genres, count(*) AS n, avg(rating) AS avg,
         CASE WHEN count(*) > 1 THEN stddev_samp(rating) / sqrt(count(*)) END AS se
  FROM train_x GROUP BY genres
)
SELECT genres, n, avg, se, avg - 2 * se AS lower, avg + 2 * se AS upper,
       row_number() OVER (ORDER BY avg ASC, genres ASC NULLS LAST) AS rank
FROM s
"""
COLUMN_SUMMARY_SQL = TRAINING_SPLIT_SQL + """
, t AS (SELECT CAST(userId AS DOUBLE) AS userId, CAST(movieId AS DOUBLE) AS movieId, rating,
               CAST("timestamp" AS DOUBLE) AS "timestamp", title, genres, CAST(year AS DOUBLE) AS year
        FROM train)
""" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n, count(*) - count("{c}") AS n_missing,
  min("{c}") AS min, quantile_cont("{c}", 0.25) AS q1, quantile_cont("{c}", 0.5) AS median,
  avg("{c}") AS mean, quantile_cont("{c}", 0.75) AS q3, max("{c}") AS max FROM t"""
    for c in ("userId", "movieId", "rating", "timestamp", "year")) + "\nUNION ALL\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}', count(*), count(*) - count({c}), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
  NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM t""" for c in ("title", "genres"))


def _histogram_sql(values_cte: str, bins: int) -> str:
    """Equal-width bins centred on multiples of w over the values ``x`` of
    the CTE ``vals``; empty bins between the lowest and highest included."""
    return values_cte + f"""
, st AS (SELECT min(x) AS lo, max(x) AS hi FROM vals)
, wd AS (SELECT lo, hi, CASE WHEN hi = lo THEN 0.1 ELSE (hi - lo) / {bins - 1} END AS w FROM st)
, kk AS (SELECT w, CAST(floor(lo / w + 0.5) AS BIGINT) AS k0,
                CAST(greatest(ceil(hi / w - 0.5), floor(lo / w + 0.5)) AS BIGINT) AS kmax FROM wd)
, binned AS (SELECT CAST(greatest(ceil(x / w - 0.5), k0) AS BIGINT) AS bin FROM vals CROSS JOIN kk)
, spine AS (SELECT unnest(range(k0, kmax + 1)) AS bin, w FROM kk)
SELECT spine.bin, (spine.bin - 0.5) * spine.w AS lower, (spine.bin + 0.5) * spine.w AS upper,
       count(binned.bin) AS n
FROM spine LEFT JOIN binned ON spine.bin = binned.bin
GROUP BY spine.bin, spine.w
"""


MOVIE_ACTIVITY_HISTOGRAM_SQL = TRAINING_SPLIT_SQL + _histogram_sql(
    ", vals AS (SELECT log10(count(*)) AS x FROM train GROUP BY movieId)", 30)
USER_ACTIVITY_HISTOGRAM_SQL = TRAINING_SPLIT_SQL + _histogram_sql(
    ", vals AS (SELECT log10(count(*)) AS x FROM train GROUP BY userId)", 30)
MOVIE_EFFECT_HISTOGRAM_SQL = TRAINING_SPLIT_SQL + _histogram_sql("""
, vals AS (SELECT avg(t.rating - mu.mu) AS x FROM train t CROSS JOIN mu GROUP BY t.movieId)""", 20)
USER_EFFECT_HISTOGRAM_SQL = TRAINING_SPLIT_SQL + _histogram_sql("""
, me AS (SELECT t.movieId, sum(t.rating - mu.mu) / count(*) AS b FROM train t CROSS JOIN mu GROUP BY t.movieId)
, vals AS (SELECT sum(t.rating - mu.mu - me.b) / count(*) AS x FROM train t CROSS JOIN mu
           JOIN me ON t.movieId IS NOT DISTINCT FROM me.movieId GROUP BY t.userId)""", 30)
