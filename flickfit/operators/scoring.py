"""Turning effect models into delivered predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flickfit.functions.parsing import release_year
from flickfit.functions.rounding import clamp_stars, round_to_step
from flickfit.operators.effects import EffectModel, lookup


def collapse_predictions(rows: DataFrame, keys=("userId", "movieId"), pred: str = "pred") -> DataFrame:
    """One prediction per pair: the mean of its per-genre predictions, each
    exploded row counting; NULL if any of them is NULL."""
    return rows.groupBy(*keys).agg(
        F.when(F.count(pred) == F.count(F.lit(1)), F.avg(pred)).alias(pred))


def movie_profile(catalog: DataFrame, model: EffectModel) -> DataFrame:
    """Per catalogue movie: its effect, release year and the effect sums of
    its genre rows (movie + year + genre), as an array in genre order.

    Scoring a request then needs one lookup of this bounded table and one of
    the user table, and no per-request aggregation, so it also runs
    unchanged on a stream.
    """
    movie = model.table("movieId").select("movieId", F.col("effect").alias("_bm"))
    year = model.table("year").select("year", F.col("effect").alias("_by"))
    genre = model.table("genres").select("genres", F.col("effect").alias("_bg"))
    cat = catalog.select("movieId", release_year("title").alias("year"),
                         F.posexplode_outer(F.split("genres", r"\|", -1)).alias("_pos", "genres"))
    cat = lookup(cat, movie, "movieId", ["_bm"])
    cat = lookup(cat, year, "year", ["_by"])
    cat = lookup(cat, genre, "genres", ["_bg"])
    return cat.groupBy("movieId").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("_pos"), F.col("_bm"), F.col("_by"), F.col("_bg")))).alias("_genre_rows"))


def score_requests(requests: DataFrame, catalog: DataFrame, model: EffectModel,
                   profile: DataFrame | None = None) -> DataFrame:
    """``(request_id, userId, movieId, pred)`` with half-star predictions.

    A request's prediction is the mean over its movie's genre rows of
    mu + movie + user + year + genre effect, rounded to the half star and
    clamped; NULL when the movie or user is unknown to the model.  ``profile``
    is a stored :func:`movie_profile`; without it, it is computed here.
    """
    profile = movie_profile(catalog, model) if profile is None else profile
    user = model.table("userId").select("userId", F.col("effect").alias("_bu"))
    req = requests.select("request_id", "userId", "movieId")
    req = lookup(req, profile, "movieId", ["_genre_rows"])
    req = lookup(req, user, "userId", ["_bu"])
    mu = F.lit(model.mu)
    per_row = F.transform("_genre_rows", lambda g: mu + g["_bm"] + F.col("_bu") + g["_by"] + g["_bg"])
    total = F.aggregate(per_row, F.lit(0.0), lambda acc, x: acc + x)
    n = F.size("_genre_rows")
    pred = F.when(F.col("movieId").isNotNull() & (n > 0), total / n)
    return req.select("request_id", "userId", "movieId",
                      clamp_stars(round_to_step(pred)).alias("pred"))
