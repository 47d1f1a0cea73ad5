"""Serving the final model: recommendations, and its refresh from deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flickfit.functions.rounding import clamp_stars, round_to_step
from flickfit.operators.enrich import enrich, with_release_year
from flickfit.operators.packed import attach, fit_packed, predict_packed
from flickfit.operators.ranking import global_row_number
from flickfit.operators.similar import similar_items
from flickfit.plans import delivery
from flickfit.plans.dataset import TRAINING_SPLIT_SQL, split_for
from flickfit.plans.models import FINAL_PENALTY, FULL, _CLAMP, _FINAL_CTES, _effect_ctes, _predict_sql, fitted
from flickfit.plans.quality import LATEST_RATINGS_SQL, current_ratings
from flickfit.plans.workspace import Workspace
from flickfit.sources.tables import read_catalog, read_ratings, read_requests


def best_unseen(users: DataFrame, seen: DataFrame, movies: DataFrame, k: int) -> DataFrame:
    """The first ``k`` movies that each user has not seen.

    ``movies`` (movieId, position from 1) has one order for all users, so a
    user with n seen movies finds all ``k`` among the first n + k positions,
    and no user meets the whole catalogue.  Returns the columns of ``users``,
    rank and position.
    """
    known = seen.join(movies.select("movieId", "position"), "movieId").groupBy("userId").agg(
        F.collect_set("position").alias("_seen"))
    last = movies.agg(F.max("position")).first()[0] or 0
    rows = users.join(known, "userId", "left").withColumn(
        "_seen", F.coalesce("_seen", F.array().cast("array<bigint>")))
    first = F.sequence(F.lit(1).cast("bigint"), F.least(F.lit(last).cast("bigint"), F.size("_seen") + F.lit(k)))
    free = F.slice(F.array_except(first, "_seen"), 1, k) if last else F.array().cast("array<bigint>")
    return rows.select(*users.columns, F.posexplode(free).alias("rank", "position")) \
        .withColumn("rank", (F.col("rank") + 1).cast("bigint"))


def ranked_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue's titles that the final model knows, best first:
    movieId, title, base (the prediction without the user's effect), position."""
    model = fitted(spark, split_for(spark, folder), "final")
    catalog = with_release_year(read_catalog(spark, folder))
    tables = {key: model.table(key) for key in FULL if key != "userId"}
    scored = predict_packed(catalog, tables, F.lit(model.mu), name="base").where("base is not null")
    movies = global_row_number(scored.select("movieId", "title", "base"),
                               [F.round("base", 9).desc(), F.col("movieId")], "position")
    return Workspace(spark).write(movies, "ranked_movies")


# ------------------------------------------------------------ query jobs

def recommend_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Ten movies for every training user: those with the highest prediction
    of the final model among the titles the user never rated.

    A user's effect raises all predictions alike, so one ranking of the
    catalogue serves everybody.
    """
    ws = Workspace(spark)
    model = fitted(spark, split_for(spark, folder), "final")
    movies = ranked_movies(spark, folder)
    users = model.table("userId").select("userId", F.col("effect").alias("_user"))
    chosen = best_unseen(users, read_ratings(spark, folder).select("userId", "movieId"), movies, k=10)
    return ws.write(chosen.join(movies, "position").select(
        "userId", "rank", "movieId", "title", (F.col("base") + F.col("_user")).alias("score")), "recommendations")


def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """For every movie the ten that the same users rate most alike; written as a table."""
    ws = Workspace(spark)
    return ws.write(similar_items(current_ratings(read_ratings(spark, folder)), ws, k=10, shrink=FINAL_PENALTY), "similar_movies")


def refresh_model(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivered ratings and titles, refit the final model on all
    current ratings and answer the score requests.

    The merged tables, the rejected lines, the mean, the four effect tables
    and the answers are written.  Deliveries already loaded are not loaded
    again, so a rerun gives the same answers.
    """
    ws = Workspace(spark)
    ratings = delivery.upsert_ratings(spark, folder)
    catalog = with_release_year(delivery.ingest_catalog_delivery(spark, folder))
    mean = ws.write(ratings.agg(F.avg("rating").alias("mu")), "refreshed_mean").first()["mu"]
    mu = F.lit(mean).cast("double")
    rows = enrich(ratings.select("userId", "movieId", "rating"), catalog, attributes=("genres", "year"))
    tables = fit_packed(rows, mu, FINAL_PENALTY, ws, "refreshed")
    requests = enrich(read_requests(spark, folder).select("request_id", "userId", "movieId"),
                      catalog.withColumn("_listed", F.lit(True)), attributes=("genres", "year", "_listed"))
    score = F.when(F.col("_listed"), F.col("pred"))
    answers = predict_packed(requests, tables, mu).select("request_id", "userId", "movieId", score.alias("score"))
    return ws.write(answers.withColumn("pred", clamp_stars(round_to_step("score"))), "refreshed_answers")


# ------------------------------------------------------- reference SQL

RECOMMEND_MOVIES_SQL = TRAINING_SPLIT_SQL + _FINAL_CTES + """
, cx AS (
  SELECT u.userId, c.movieId, c.title, c.year,
    unnest(CASE WHEN c.genres IS NULL THEN [NULL::VARCHAR] ELSE string_split(c.genres, '|') END) AS genres
  FROM cat c CROSS JOIN (SELECT DISTINCT userId FROM train) u
  WHERE c.movieId IN (SELECT movieId FROM train)
    AND NOT EXISTS (SELECT 1 FROM movie_ratings r WHERE r.userId = u.userId AND r.movieId = c.movieId)
), scored AS (
  SELECT userId, movieId, any_value(title) AS title, avg(pred) AS score
  FROM (""" + _predict_sql("cx", FULL, "f") + """) GROUP BY userId, movieId
)
SELECT userId, row_number() OVER (PARTITION BY userId ORDER BY round(score, 9) DESC, movieId) AS rank, movieId, title, score
FROM scored QUALIFY rank <= 10
"""

SIMILAR_MOVIES_SQL = f"""
WITH latest AS ({LATEST_RATINGS_SQL}), d AS (
  SELECT userId, movieId, rating - avg(rating) OVER (PARTITION BY userId) AS dev FROM latest
), pairs AS (
  SELECT a.movieId, b.movieId AS similar_movieId, count(*) AS n_common,
    sum(a.dev * b.dev) AS ab, sum(a.dev * a.dev) AS aa, sum(b.dev * b.dev) AS bb
  FROM d a JOIN d b ON b.userId = a.userId AND b.movieId <> a.movieId GROUP BY a.movieId, b.movieId
), alike AS (
  SELECT *, round(ab / sqrt(aa * bb) * n_common / (n_common + 14), 9) AS similarity FROM pairs WHERE aa >= 1e-12 AND bb >= 1e-12
)
SELECT movieId, row_number() OVER (PARTITION BY movieId ORDER BY similarity DESC, similar_movieId) AS rank,
  similar_movieId, similarity, n_common
FROM alike WHERE similarity > 0 QUALIFY rank <= 10
"""

REFRESH_MODEL_SQL = f"""
WITH ratings AS ({delivery.UPSERT_RATINGS_SQL}), titles AS ({delivery.INGEST_CATALOG_DELIVERY_SQL}), cat AS (
  SELECT movieId, unnest(CASE WHEN genres IS NULL THEN [NULL::VARCHAR] ELSE string_split(genres, '|') END) AS genres,
    CASE WHEN length(title) >= 5 AND regexp_full_match(substr(title, length(title) - 4, 4), '[0-9]{{4}}')
         THEN CAST(substr(title, length(title) - 4, 4) AS INTEGER) END AS year
  FROM titles
), mu AS (SELECT avg(rating) AS mu FROM ratings)
, fit AS (SELECT r.*, c.genres, c.year FROM ratings r LEFT JOIN cat c ON c.movieId = r.movieId)
{_effect_ctes("fit", FULL, "14", "f")}
, asked AS (SELECT request_id, userId, r.movieId, c.genres, c.year FROM score_requests r JOIN cat c ON c.movieId = r.movieId)
, answered AS (
  SELECT request_id, CASE WHEN count(pred) = count(*) THEN avg(pred) END AS score
  FROM ({_predict_sql("asked", FULL, "f")}) GROUP BY request_id
), final AS (SELECT r.request_id, r.userId, r.movieId, score, round_even(score * 2, 0) / 2 AS rounded
             FROM score_requests r LEFT JOIN answered USING (request_id))
SELECT request_id, userId, movieId, score, {_CLAMP} AS pred FROM final
"""
