"""Watching the final model: where it errs, how its recommendations fare and
how well it predicts new deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flickfit.operators.enrich import enrich, with_release_year
from flickfit.operators.packed import SEPARATOR, attach, predict_packed
from flickfit.operators.ranking import global_row_number
from flickfit.plans import delivery, models
from flickfit.plans.dataset import TRAINING_SPLIT_SQL, split_for
from flickfit.plans.models import FULL, _FINAL_CTES, _PAIRS, _predict_sql, fitted
from flickfit.plans.service import best_unseen, ranked_movies
from flickfit.plans.workspace import Workspace
from flickfit.sources.tables import read_catalog, read_table

LIST_LENGTH = 10


def _magnitude(count: str):
    """The greatest power of ten not above a count, as text."""
    return F.concat(F.lit("1"), F.repeat(F.lit("0"), F.length(F.col(count).cast("string")) - 1))


def segment_errors(scored: DataFrame) -> DataFrame:
    """Error figures by genre, release year and activity.

    ``scored`` has error, genres (packed), year, movie_activity and
    user_activity.  Rows are added up by all four before they are handed to
    their segments, so a row is not copied for each of them.
    """
    cells = scored.groupBy("genres", "year", "movie_activity", "user_activity").agg(
        F.count("*").alias("n"), F.sum("error").alias("s"), F.sum(F.abs("error")).alias("a"),
        F.sum(F.col("error") ** 2).alias("q"))
    genres = F.coalesce(F.array_distinct(F.split("genres", SEPARATOR, -1)), F.array(F.lit(None).cast("string")))

    def entry(segment, level):
        return F.struct(F.lit(segment).alias("segment"), level.cast("string").alias("level"))
    segments = F.concat(F.transform(genres, lambda g: entry("genre", g)),
                        F.array(*[entry(c, F.col(c)) for c in ("year", "movie_activity", "user_activity")]))
    sums = cells.select("n", "s", "a", "q", F.inline(segments)).groupBy("segment", "level").agg(
        *[F.sum(c).alias(c) for c in ("n", "s", "a", "q")])
    return sums.select("segment", "level", "n", (F.col("s") / F.col("n")).alias("bias"),
                       (F.col("a") / F.col("n")).alias("mae"), F.sqrt(F.col("q") / F.col("n")).alias("rmse"))


# ------------------------------------------------------------ query jobs

def error_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout error of the final model by genre, release year, and how often
    the movie and the user were rated (by powers of ten)."""
    st = split_for(spark, folder)
    rows = attach(st.validation, models.pair_predictions(spark, folder), ["userId", "movieId"], "pred", "pred")
    rows = rows.where("pred is not null").withColumn("error", F.col("rating") - F.col("pred"))
    for key, name in (("movieId", "movie_activity"), ("userId", "user_activity")):
        rows = attach(rows, st.train.groupBy(key).agg(F.count("*").alias("n")), [key], "n", name)
        rows = rows.withColumn(name, _magnitude(name))
    return segment_errors(rows)


def monitor_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """For every delivered ratings file, how many lines are valid and can be
    predicted by the model fitted before it, and how far off this is."""
    st = split_for(spark, folder)
    model = fitted(spark, st, "final")
    catalog = with_release_year(read_catalog(spark, folder)).withColumn("_listed", F.lit(True))
    valid = enrich(delivery.ingest_rating_delivery(spark, folder), catalog, attributes=("genres", "year", "_listed"))
    scored = predict_packed(valid, {key: model.table(key) for key in FULL}, F.lit(model.mu))
    error = F.when(F.col("_listed"), F.col("rating") - F.col("pred"))
    plain = F.when(error.isNotNull(), F.col("rating") - F.lit(model.mu))
    found = scored.groupBy("source_file").agg(
        F.count("*").alias("n_valid"), F.count(error).alias("n_scored"), F.sqrt(F.avg(error ** 2)).alias("rmse"),
        F.avg(error).alias("bias"), F.sqrt(F.avg(plain ** 2)).alias("rmse_mean"))
    files = read_table(spark, folder, "rating_lines").groupBy("source_file").agg(F.count("*").alias("n_lines"))
    holdout = models.rmse_pair_collapsed(spark, folder).first()["rmse"]
    none = F.lit(0).cast("bigint")
    return files.join(found, "source_file", "left").select(
        "source_file", "n_lines", F.coalesce("n_valid", none).alias("n_valid"), F.coalesce("n_scored", none).alias("n_scored"),
        "rmse", "bias", "rmse_mean", F.lit(holdout).cast("double").alias("holdout_rmse"))


def recommendation_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Recall and discounted gain of ten recommendations per user, judged by
    the held-out ratings above the mean: the final model's against the titles
    with most ratings."""
    st, ws = split_for(spark, folder), Workspace(spark)
    seen = st.train.select("userId", "movieId")
    counts = seen.groupBy("movieId").agg(F.count("*").alias("n"))
    candidates = read_catalog(spark, folder).select("movieId").join(counts, "movieId")
    liked = st.validation.where(F.col("rating") > F.lit(st.mu)).select("userId", "movieId").distinct()
    liked = ws.write(liked.join(candidates.select("movieId"), "movieId", "left_semi")
                     .join(seen, ["userId", "movieId"], "left_anti"), "liked_movies")
    users = liked.groupBy("userId").agg(F.count("*").alias("liked"))
    popular = global_row_number(candidates, [F.col("n").desc(), F.col("movieId")], "position")
    gain = lambda rank: 1 / F.log2(rank + F.lit(1.0))
    best = F.aggregate(F.sequence(F.lit(1), F.least(F.col("liked").cast("int"), F.lit(LIST_LENGTH))), F.lit(0.0), lambda s, i: s + gain(i))
    out = None
    for method, movies in (("final model", ranked_movies(spark, folder)), ("most rated", popular)):
        lists = best_unseen(users.select("userId"), seen.join(users, "userId", "left_semi"), movies, LIST_LENGTH)
        hits = lists.join(movies.select("position", "movieId"), "position").join(liked, ["userId", "movieId"]) \
            .groupBy("userId").agg(F.count("*").alias("hits"), F.sum(gain(F.col("rank"))).alias("gain"))
        scores = users.join(hits, "userId", "left").agg(
            F.count("*").alias("n_users"), F.coalesce(F.sum("hits"), F.lit(0)).alias("n_hits"),
            F.avg(F.coalesce("hits", F.lit(0)) / F.col("liked")).alias("recall"),
            F.avg(F.coalesce("gain", F.lit(0.0)) / best).alias("ndcg"))
        scores = scores.select(F.lit(method).alias("method"), "*")
        out = scores if out is None else out.unionByName(scores)
    return out


# ------------------------------------------------------- reference SQL

_MAGNITUDE = "'1' || repeat('0', length(CAST({} AS VARCHAR)) - 1)"
ERROR_BY_SEGMENT_SQL = TRAINING_SPLIT_SQL + _PAIRS + f"""
, tm AS (SELECT movieId, count(*) AS n FROM train GROUP BY movieId)
, tu AS (SELECT userId, count(*) AS n FROM train GROUP BY userId)
, errors AS (
  SELECT v.genres, v.year, {_MAGNITUDE.format("tm.n")} AS tm, {_MAGNITUDE.format("tu.n")} AS tu, v.rating - p.pred AS e
  FROM validation v
  JOIN pairs p ON v.userId IS NOT DISTINCT FROM p.userId AND v.movieId IS NOT DISTINCT FROM p.movieId
  LEFT JOIN tm ON tm.movieId IS NOT DISTINCT FROM v.movieId LEFT JOIN tu ON tu.userId IS NOT DISTINCT FROM v.userId
  WHERE p.pred IS NOT NULL
), levels AS (
  SELECT 'genre' AS segment, e,
    unnest(CASE WHEN genres IS NULL THEN [NULL::VARCHAR] ELSE list_distinct(string_split(genres, '|')) END) AS level FROM errors
  UNION ALL SELECT 'year', e, CAST(year AS VARCHAR) FROM errors
  UNION ALL SELECT 'movie_activity', e, tm FROM errors
  UNION ALL SELECT 'user_activity', e, tu FROM errors
)
SELECT segment, level, count(*) AS n, avg(e) AS bias, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM levels GROUP BY segment, level
"""

MONITOR_DELIVERIES_SQL = TRAINING_SPLIT_SQL + _PAIRS + f"""
, delivered AS ({delivery.INGEST_RATING_DELIVERY_SQL}), dx AS (
  SELECT d.*, c.year, c.movieId IS NOT NULL AS listed,
    unnest(CASE WHEN c.genres IS NULL THEN [NULL::VARCHAR] ELSE string_split(c.genres, '|') END) AS genres
  FROM delivered d LEFT JOIN cat c ON c.movieId = d.movieId
), scored AS (
  SELECT source_file, line_no, any_value(rating) AS rating,
    CASE WHEN count(pred) = count(*) AND bool_and(listed) THEN avg(pred) END AS score
  FROM ({_predict_sql("dx", FULL, "f")}) GROUP BY source_file, line_no
), files AS (SELECT source_file, count(*) AS n_lines FROM rating_lines GROUP BY source_file)
SELECT f.source_file, any_value(n_lines) AS n_lines, count(s.line_no) AS n_valid, count(score) AS n_scored,
  sqrt(avg((rating - score) ^ 2)) AS rmse, avg(rating - score) AS bias,
  sqrt(avg((rating - (SELECT mu FROM mu)) ^ 2) FILTER (WHERE score IS NOT NULL)) AS rmse_mean,
  (SELECT sqrt(avg((v.rating - p.pred) ^ 2)) FROM validation v JOIN pairs p
   ON v.userId IS NOT DISTINCT FROM p.userId AND v.movieId IS NOT DISTINCT FROM p.movieId) AS holdout_rmse
FROM files f LEFT JOIN scored s ON s.source_file = f.source_file GROUP BY f.source_file
"""

RECOMMENDATION_QUALITY_SQL = TRAINING_SPLIT_SQL + _FINAL_CTES + f"""
, cand AS (SELECT c.movieId, c.genres, c.year, t.n FROM cat c JOIN (SELECT movieId, count(*) AS n FROM train GROUP BY movieId) t
           ON t.movieId = c.movieId)
, liked AS (SELECT DISTINCT v.userId, v.movieId FROM validation v JOIN cand ON cand.movieId = v.movieId CROSS JOIN mu
            WHERE v.rating > mu AND NOT EXISTS (SELECT 1 FROM train t WHERE t.userId = v.userId AND t.movieId = v.movieId))
, users AS (SELECT userId, count(*) AS liked FROM liked GROUP BY userId)
, cx AS (SELECT movieId, n, year, 0.0 AS zero,
           unnest(CASE WHEN genres IS NULL THEN [NULL::VARCHAR] ELSE string_split(genres, '|') END) AS genres FROM cand)
, base AS (SELECT x.movieId, any_value(x.n) AS n, avg(mu + f0.effect + f2.effect + f3.effect) AS base
           FROM cx x CROSS JOIN mu JOIN f0 ON f0.movieId = x.movieId JOIN f2 ON f2.year IS NOT DISTINCT FROM x.year
           JOIN f3 ON f3.genres IS NOT DISTINCT FROM x.genres GROUP BY x.movieId)
, open AS (SELECT u.userId, b.* FROM users u CROSS JOIN base b
           WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.userId = u.userId AND t.movieId = b.movieId))
, lists AS (
  SELECT 'final model' AS method, userId, movieId,
    row_number() OVER (PARTITION BY userId ORDER BY round(base, 9) DESC, movieId) AS rank FROM open
  UNION ALL
  SELECT 'most rated', userId, movieId, row_number() OVER (PARTITION BY userId ORDER BY n DESC, movieId) FROM open
), hits AS (
  SELECT method, l.userId, count(*) AS hits, sum(1 / log2(1 + rank)) AS gain
  FROM lists l JOIN liked k ON k.userId = l.userId AND k.movieId = l.movieId WHERE rank <= {LIST_LENGTH} GROUP BY method, l.userId
), ideal AS (SELECT k, sum(1 / log2(1 + k)) OVER (ORDER BY k) AS best FROM range(1, {LIST_LENGTH + 1}) t(k))
SELECT m.method, count(u.userId) AS n_users, coalesce(sum(hits), 0) AS n_hits,
  avg(coalesce(hits, 0) / u.liked) AS recall, avg(coalesce(gain, 0) / best) AS ndcg
FROM (VALUES ('final model'), ('most rated')) m(method) LEFT JOIN users u ON true
LEFT JOIN hits h ON h.method = m.method AND h.userId = u.userId LEFT JOIN ideal ON k = least(u.liked, {LIST_LENGTH})
GROUP BY m.method
"""
