"""The five rating models, their tuning and the delivered predictions.

* mean only, movie effect, movie + user effect (penalty 0),
* regularised movie + user effects, penalty tuned over 0, 0.25, ..., 10,
* movie + user + release-year + genre effects on genre-exploded rows,
  movie/user penalty tuned over 0, 1, ..., 20 with the year and genre
  penalties held at the two-effect optimum.

The four-effect model is fitted and scored on genre-exploded rows, so a
movie with k genres weighs k times; its intercept is the mean of the
unexploded training ratings.  Its RMSE is therefore not strictly comparable
with the other four (``rmse_pair_collapsed`` gives the comparable figure).
Penalties are tuned on the validation rows that are also reported, which
flatters the tuned models; ``cross_validated_lambda`` tunes on training rows
only.

Fitted tables, sweeps and predictions are written below the shared folder
and reused by later jobs of the same session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flickfit.functions.rounding import clamp_stars, round_to_step
from flickfit.operators.backfit import joint_effects
from flickfit.operators.effects import EffectModel, constant_model, fit_effects
from flickfit.operators.metrics import rmse
from flickfit.operators.packed import fit_packed
from flickfit.operators.scoring import collapse_predictions, score_requests
from flickfit.operators.sweep import best_penalty, cross_validate, penalty_grid, sweep
from flickfit.plans.dataset import TRAINING_SPLIT_SQL, SplitTables, split_for
from flickfit.plans.workspace import Workspace
from flickfit.sources.tables import read_catalog, read_requests

MOVIE = ["movieId"]
MOVIE_USER = ["movieId", "userId"]
FULL = ["movieId", "userId", "year", "genres"]
TWO_EFFECT_GRID = penalty_grid(0.0, 10.0, 0.25)
FOUR_EFFECT_GRID = penalty_grid(0.0, 20.0, 1.0)
FINAL_PENALTY = 14.0

# The labels of the model comparison, in the order the models are built.
METHOD_LABELS = [
    "Using mean only",
    "Movie Effect Model",
    "Movie and User Effect Model",
    "Regularized Movie and User Effect Model",
    "Reg Movie, User, Year, and Genre Effect Model",
]


def _memo(st: SplitTables, key, build):
    if key not in st.memo:
        st.memo[key] = build()
    return st.memo[key]


def _ws(spark) -> Workspace:
    return Workspace(spark)


# ---------------------------------------------------------------- fitting

def _four_effects(st: SplitTables, penalty: float, ws: Workspace, name: str) -> EffectModel:
    """The four-effect model, fitted on packed genres; exploded rows give the same effects."""
    tables = fit_packed(st.train, F.lit(st.mu), penalty, ws, name)
    return EffectModel(st.mu, FULL, [penalty] * len(FULL), [tables[key] for key in FULL])


def fitted(spark: SparkSession, st: SplitTables, which: str) -> EffectModel:
    """One of the named models, fitted once per split."""
    ws = _ws(spark)

    def build():
        if which == "mean":
            return constant_model(st.mu)
        if which == "movie":
            return fit_effects(st.train, MOVIE, 0.0, st.mu, ws=ws, name="movie_model")
        if which == "movie_user":
            return fit_effects(st.train, MOVIE_USER, 0.0, st.mu, ws=ws, name="movie_user_model")
        if which == "reg_movie_user":
            lam = best(spark, st, "movie_user")[0]
            return fit_effects(st.train, MOVIE_USER, lam, st.mu, ws=ws, name="reg_movie_user_model")
        if which == "full_best":
            lam = best(spark, st, "full")[0]
            return _four_effects(st, lam, ws, "full_best_model")
        if which == "final":
            return _four_effects(st, FINAL_PENALTY, ws, "final_model")
        raise KeyError(which)
    return _memo(st, ("model", which), build)


def curve(spark: SparkSession, st: SplitTables, which: str) -> DataFrame:
    """A written tuning curve ``(lambda, rmse)``."""
    ws = _ws(spark)

    def build():
        if which == "movie_user":
            c = sweep(st.train, st.validation, st.mu, MOVIE_USER, TWO_EFFECT_GRID, ws=ws,
                      name="sweep_movie_user")
        elif which in ("full", "full_uniform"):
            fixed = {}
            if which == "full":
                lam = best(spark, st, "movie_user")[0]
                fixed = {"year": lam, "genres": lam}
            c = sweep(st.train, st.validation, st.mu, FULL, FOUR_EFFECT_GRID,
                      fixed=fixed, ws=ws, name=f"sweep_{which}", packed=True)
        else:
            raise KeyError(which)
        return ws.write(c, f"curve_{which}")
    return _memo(st, ("curve", which), build)


def best(spark: SparkSession, st: SplitTables, which: str) -> tuple:
    return _memo(st, ("best", which), lambda: best_penalty(curve(spark, st, which)))


def _effects_out(model: EffectModel, key: str) -> DataFrame:
    return model.table(key).select(key, "effect", "n")


# ------------------------------------------------------------ query jobs

def global_mean(spark: SparkSession, folder: str) -> DataFrame:
    """The intercept: mean training rating, unexploded, repeats counting."""
    return split_for(spark, folder).train.agg(F.avg("rating").alias("mu"))


def movie_effects(spark, folder):
    """Mean residual rating above mu per movie (penalty 0)."""
    st = split_for(spark, folder)
    return _effects_out(fitted(spark, st, "movie"), "movieId")


def user_effects(spark, folder):
    """Mean residual per user after mu and the movie effect (penalty 0)."""
    st = split_for(spark, folder)
    return _effects_out(fitted(spark, st, "movie_user"), "userId")


def reg_movie_effects(spark, folder):
    """Movie effects shrunk with the best two-effect penalty."""
    st = split_for(spark, folder)
    return _effects_out(fitted(spark, st, "reg_movie_user"), "movieId")


def reg_user_effects(spark, folder):
    """User effects shrunk with the best two-effect penalty, after the
    regularised movie effects."""
    st = split_for(spark, folder)
    return _effects_out(fitted(spark, st, "reg_movie_user"), "userId")


def full_movie_effects(spark, folder):
    """Movie effects of the four-effect model (exploded rows, penalty 14)."""
    st = split_for(spark, folder)
    return _effects_out(fitted(spark, st, "final"), "movieId")


def full_user_effects(spark, folder):
    """User effects of the four-effect model (exploded rows, penalty 14)."""
    st = split_for(spark, folder)
    return _effects_out(fitted(spark, st, "final"), "userId")


def year_effects(spark, folder):
    """Release-year effects of the four-effect model (penalty 14)."""
    st = split_for(spark, folder)
    return _effects_out(fitted(spark, st, "final"), "year")


def genre_effects(spark, folder):
    """Single-genre effects of the four-effect model (penalty 14)."""
    st = split_for(spark, folder)
    return _effects_out(fitted(spark, st, "final"), "genres")


def _score(model: EffectModel, rows: DataFrame) -> DataFrame:
    return rmse(model.predict(rows.select(*dict.fromkeys(model.keys + ["rating"]))))


def rmse_baseline(spark, folder):
    """Holdout RMSE of predicting mu for every validation row."""
    st = split_for(spark, folder)
    return _score(fitted(spark, st, "mean"), st.validation)


def rmse_movie(spark, folder):
    """Holdout RMSE of the movie-effect model."""
    st = split_for(spark, folder)
    return _score(fitted(spark, st, "movie"), st.validation)


def rmse_movie_user(spark, folder):
    """Holdout RMSE of unregularised movie plus user effects."""
    st = split_for(spark, folder)
    return _score(fitted(spark, st, "movie_user"), st.validation)


def rmse_reg_movie_user(spark, folder):
    """Holdout RMSE of regularised movie and user effects at the best
    two-effect penalty."""
    st = split_for(spark, folder)
    return _score(fitted(spark, st, "reg_movie_user"), st.validation)


def rmse_full(spark, folder):
    """Holdout RMSE of the four-effect model refitted at the best
    four-effect penalty, on genre-exploded validation rows."""
    st = split_for(spark, folder)
    return _score(fitted(spark, st, "full_best"), st.validation_exploded)


def sweep_movie_user(spark, folder):
    """Validation RMSE of regularised movie + user effects for 41 penalties."""
    return curve(spark, split_for(spark, folder), "movie_user")


def sweep_full(spark, folder):
    """Validation RMSE of the four-effect model for movie/user penalties
    0..20, year and genre penalties held at the two-effect optimum."""
    return curve(spark, split_for(spark, folder), "full")


def sweep_full_uniform(spark, folder):
    """As sweep_full with one penalty shared by all four effects."""
    return curve(spark, split_for(spark, folder), "full_uniform")


def best_lambda(spark, folder):
    """The penalty with the lowest validation RMSE for each sweep."""
    st = split_for(spark, folder)
    parts = []
    for label, which in (("movie_user", "movie_user"), ("full", "full")):
        c = curve(spark, st, which).where(F.col("rmse").isNotNull() & ~F.isnan("rmse"))
        top = c.orderBy("rmse", "lambda").limit(1)
        parts.append(top.select(F.lit(label).alias("model"), "lambda", "rmse"))
    return parts[0].unionByName(parts[1])


def model_comparison(spark, folder):
    """Five rows of method and holdout RMSE; written as a table."""
    st = split_for(spark, folder)
    jobs = [
        (fitted(spark, st, "mean"), st.validation),
        (fitted(spark, st, "movie"), st.validation),
        (fitted(spark, st, "movie_user"), st.validation),
        (fitted(spark, st, "reg_movie_user"), st.validation),
        (fitted(spark, st, "full_best"), st.validation_exploded),
    ]
    out = None
    for label, (model, rows) in zip(METHOD_LABELS, jobs):
        part = _score(model, rows).select(F.lit(label).alias("method"), "rmse")
        out = part if out is None else out.unionByName(part)
    return _memo(st, ("table", "model_comparison"),
                 lambda: _ws(spark).write(out, "model_comparison"))


def movie_user_lift(spark, folder):
    """How much better movie + user effects predict held-out ratings than
    the global mean: both RMSEs and the number of rows scored."""
    st = split_for(spark, folder)
    model = fitted(spark, st, "movie_user")
    scored = model.predict(st.validation.select("movieId", "userId", "rating"))
    return scored.agg(
        F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(st.mu), 2))).alias("rmse_mean"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("pred"), 2))).alias("rmse_movie_user"),
        F.count("pred").alias("n_scored"))


# ---------------------------------------------------------- predictions

def _predict_full(spark, st: SplitTables) -> DataFrame:
    model = fitted(spark, st, "final")
    rows = st.unlabelled_exploded.select("userId", "movieId", "year", "genres")
    return model.predict(rows).select("userId", "movieId", "genres", "pred")


def predict_full(spark, folder):
    """Four-effect prediction (penalty 14) for every genre-exploded
    validation row of the scoring input."""
    return _predict_full(spark, split_for(spark, folder))


def _pairs(spark, st: SplitTables) -> DataFrame:
    return _memo(st, ("table", "pairs"), lambda: _ws(spark).write(
        collapse_predictions(_predict_full(spark, st)), "pair_predictions"))


def pair_predictions(spark, folder):
    """Mean of the per-genre predictions per (user, movie) pair."""
    return _pairs(spark, split_for(spark, folder))


def final_predictions(spark, folder):
    """Half-star predictions for the validation pairs; written as a table."""
    st = split_for(spark, folder)
    pairs = _pairs(spark, st)
    out = pairs.select("userId", "movieId", clamp_stars(round_to_step("pred")).alias("pred"))
    return _memo(st, ("table", "final"), lambda: _ws(spark).write(out, "final_predictions"))


def rmse_pair_collapsed(spark, folder):
    """Holdout RMSE of the collapsed, unrounded four-effect predictions,
    one score per validation rating."""
    st = split_for(spark, folder)
    pairs = _pairs(spark, st).withColumnRenamed("userId", "_u").withColumnRenamed("movieId", "_m")
    v = st.validation.select("userId", "movieId", "rating")
    joined = v.join(pairs, v.userId.eqNullSafe(pairs._u) & v.movieId.eqNullSafe(pairs._m), "left")
    return rmse(joined)


def final_prediction_summary(spark, folder):
    """Pairs delivered, sum of predictions, NULLs and clamped counts."""
    st = split_for(spark, folder)
    pairs = _pairs(spark, st)
    rounded = round_to_step("pred")
    final = clamp_stars(rounded)
    return pairs.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.sum(final).alias("sum_pred"),
        F.count_if(F.col("pred").isNull()).alias("n_null"),
        F.count_if(rounded < 1).alias("n_clamped_low"),
        F.count_if(rounded > 5).alias("n_clamped_high"),
    )


def score_request_predictions(spark, folder):
    """Answer every score request with a half-star prediction of the final
    model; written as a table."""
    st = split_for(spark, folder)
    model = fitted(spark, st, "final")
    answered = score_requests(read_requests(spark, folder), read_catalog(spark, folder), model)
    return _ws(spark).write(answered, "answered_requests")


# ------------------------------------------------------ further models

BACKFIT_LABELS = ["movie", "user", "year", "genre"]
CV_FOLDS = 5


def backfit_effects(spark, folder):
    """The four penalised effects (penalty 14) fitted jointly to convergence
    on genre-exploded training rows, mu fixed; one row per effect level."""
    st = split_for(spark, folder)

    def build():
        fit = joint_effects(st.train, FULL, BACKFIT_LABELS, FINAL_PENALTY, st.mu, _ws(spark))
        return _ws(spark).write(fit, "backfit_effects")
    return _memo(st, ("table", "backfit"), build)


def cross_validated_lambda(spark, folder, folds: int = CV_FOLDS):
    """Tune the two-effect penalty by k-fold cross-validation on training
    rows only.

    Folds are drawn per (user, movie) pair, so repeats of a pair never sit
    on both sides.  Each fold is scored by a model fitted on the other
    folds (with their own mean); ``rmse`` is the mean over folds, and
    ``chosen`` marks the smallest penalty with the lowest mean.
    """
    st = split_for(spark, folder)
    ws = _ws(spark)

    def build():
        fold = F.pmod(F.xxhash64(F.lit("fold"), "userId", "movieId"), F.lit(folds)) + 1
        rows = ws.write(st.train.select("userId", "movieId", "rating", fold.alias("fold")), "cv_folds")
        curves = ws.write(cross_validate(rows, TWO_EFFECT_GRID, ws, folds), "cv_curves").where("n_scored > 0")
        mean = curves.groupBy("lambda").agg(F.avg("rmse").alias("rmse"), F.count("*").alias("folds"))
        lam, _ = best_penalty(mean)
        return ws.write(mean.withColumn("chosen", F.col("lambda") == F.lit(lam)), "cv_lambda")
    return _memo(st, ("table", "cv"), build)


# ------------------------------------------------------- reference SQL
# DuckDB statements stating what the jobs above return.  They extend the
# split prefix; ``_effect_ctes`` spells out the sequential recurrence.

def _effect_ctes(rows: str, keys: list[str], penalty: str, name: str) -> str:
    """CTEs ``{name}0``, ``{name}1``, ... with (key, effect, n) per key."""
    parts = []
    for i, key in enumerate(keys):
        joins = "".join(
            f" JOIN {name}{j} ON x.{keys[j]} IS NOT DISTINCT FROM {name}{j}.{keys[j]}" for j in range(i))
        resid = "x.rating - mu" + "".join(f" - {name}{j}.effect" for j in range(i))
        parts.append(f""", {name}{i} AS (
  SELECT x.{key}, sum({resid}) / (count(*) + {penalty}) AS effect, count(*) AS n
  FROM {rows} x CROSS JOIN mu{joins} GROUP BY x.{key})""")
    return "".join(parts)


def _predict_sql(rows: str, keys: list[str], name: str, extra: str = "") -> str:
    joins = "".join(
        f" LEFT JOIN {name}{j} ON x.{k} IS NOT DISTINCT FROM {name}{j}.{k}" for j, k in enumerate(keys))
    pred = "mu" + "".join(f" + {name}{j}.effect" for j in range(len(keys)))
    return f"SELECT x.*, {pred} AS pred{extra} FROM {rows} x CROSS JOIN mu{joins}"


_RMSE = "SELECT sqrt(avg((rating - pred) ^ 2)) AS rmse, count(pred) AS n_scored FROM ({})"
_FULL = ["movieId", "userId", "year", "genres"]
_TWO = ["movieId", "userId"]

GLOBAL_MEAN_SQL = TRAINING_SPLIT_SQL + "SELECT mu FROM mu"
MOVIE_EFFECTS_SQL = TRAINING_SPLIT_SQL + _effect_ctes("train", ["movieId"], "0", "e") + " SELECT * FROM e0"
USER_EFFECTS_SQL = TRAINING_SPLIT_SQL + _effect_ctes("train", _TWO, "0", "e") + " SELECT * FROM e1"
_FINAL_CTES = _effect_ctes("train_x", _FULL, "14", "f")
FULL_MOVIE_EFFECTS_SQL = TRAINING_SPLIT_SQL + _FINAL_CTES + " SELECT * FROM f0"
FULL_USER_EFFECTS_SQL = TRAINING_SPLIT_SQL + _FINAL_CTES + " SELECT * FROM f1"
YEAR_EFFECTS_SQL = TRAINING_SPLIT_SQL + _FINAL_CTES + " SELECT * FROM f2"
GENRE_EFFECTS_SQL = TRAINING_SPLIT_SQL + _FINAL_CTES + " SELECT * FROM f3"
RMSE_BASELINE_SQL = TRAINING_SPLIT_SQL + _RMSE.format(_predict_sql("validation", [], "e"))
RMSE_MOVIE_SQL = TRAINING_SPLIT_SQL + _effect_ctes("train", ["movieId"], "0", "e") + " " + \
    _RMSE.format(_predict_sql("validation", ["movieId"], "e"))
RMSE_MOVIE_USER_SQL = TRAINING_SPLIT_SQL + _effect_ctes("train", _TWO, "0", "e") + " " + \
    _RMSE.format(_predict_sql("validation", _TWO, "e"))
MOVIE_USER_LIFT_SQL = TRAINING_SPLIT_SQL + _effect_ctes("train", _TWO, "0", "e") + """
SELECT sqrt(avg((rating - mu) ^ 2)) AS rmse_mean, sqrt(avg((rating - pred) ^ 2)) AS rmse_movie_user,
       count(pred) AS n_scored
FROM (""" + _predict_sql("validation", _TWO, "e", extra=", mu") + ")"
_PREDICT_FULL = _FINAL_CTES + ", pf AS (" + _predict_sql("unlabelled_x", _FULL, "f") + ")"
PREDICT_FULL_SQL = TRAINING_SPLIT_SQL + _PREDICT_FULL + " SELECT userId, movieId, genres, pred FROM pf"
_PAIRS = _PREDICT_FULL + """, pairs AS (
  SELECT userId, movieId, CASE WHEN count(pred) = count(*) THEN avg(pred) END AS pred
  FROM pf GROUP BY userId, movieId
), final AS (
  SELECT userId, movieId, round_even(pred * 2, 0) / 2 AS rounded FROM pairs
)"""
_CLAMP = "CASE WHEN rounded < 1 THEN 0.5 WHEN rounded > 5 THEN 5.0 ELSE rounded END"
PAIR_PREDICTIONS_SQL = TRAINING_SPLIT_SQL + _PAIRS + " SELECT * FROM pairs"
FINAL_PREDICTIONS_SQL = TRAINING_SPLIT_SQL + _PAIRS + f" SELECT userId, movieId, {_CLAMP} AS pred FROM final"
FINAL_PREDICTION_SUMMARY_SQL = TRAINING_SPLIT_SQL + _PAIRS + f"""
SELECT count(*) AS n_pairs, sum({_CLAMP}) AS sum_pred, count(*) - count(rounded) AS n_null,
       count(*) FILTER (WHERE rounded < 1) AS n_clamped_low,
       count(*) FILTER (WHERE rounded > 5) AS n_clamped_high
FROM final
"""
RMSE_PAIR_COLLAPSED_SQL = TRAINING_SPLIT_SQL + _PAIRS + """
SELECT sqrt(avg((v.rating - p.pred) ^ 2)) AS rmse, count(p.pred) AS n_scored
FROM validation v LEFT JOIN pairs p
  ON v.userId IS NOT DISTINCT FROM p.userId AND v.movieId IS NOT DISTINCT FROM p.movieId
"""
SCORE_REQUEST_PREDICTIONS_SQL = TRAINING_SPLIT_SQL + _FINAL_CTES + """
, req AS (
  SELECT r.request_id, r.userId, r.movieId, c.year,
    unnest(CASE WHEN c.genres IS NULL THEN [NULL::VARCHAR] ELSE string_split(c.genres, '|') END) AS genres
  FROM score_requests r LEFT JOIN cat c ON r.movieId = c.movieId
), rp AS (""" + _predict_sql("req", _FULL, "f") + """
), agg AS (
  SELECT request_id, any_value(userId) AS userId, any_value(movieId) AS movieId,
         CASE WHEN count(pred) = count(*) AND any_value(movieId) IS NOT NULL
              THEN round_even(avg(pred) * 2, 0) / 2 END AS rounded
  FROM rp GROUP BY request_id
)
SELECT request_id, userId, movieId, """ + _CLAMP + " AS pred FROM agg"

# The two-effect sweep: one penalty for both effects, 41 values.
_SWEEP2 = """
, grid2 AS (SELECT CAST(i AS DOUBLE) * 0.25 AS lam FROM range(0, 41) t(i))
, ms2 AS (SELECT movieId, sum(rating - mu) AS s, count(*) AS n FROM train CROSS JOIN mu GROUP BY movieId)
, us2 AS (
  SELECT g.lam, x.userId, sum(x.rating - mu - ms2.s / (ms2.n + g.lam)) / (count(*) + g.lam) AS bu
  FROM train x CROSS JOIN mu CROSS JOIN grid2 g JOIN ms2 ON x.movieId IS NOT DISTINCT FROM ms2.movieId
  GROUP BY g.lam, x.userId)
, curve2 AS (
  SELECT g.lam AS "lambda", sqrt(avg((v.rating - (mu + ms2.s / (ms2.n + g.lam) + us2.bu)) ^ 2)) AS rmse
  FROM validation v CROSS JOIN mu CROSS JOIN grid2 g
  LEFT JOIN ms2 ON v.movieId IS NOT DISTINCT FROM ms2.movieId
  LEFT JOIN us2 ON us2.lam = g.lam AND us2.userId = v.userId
  GROUP BY g.lam)
, best2 AS (SELECT "lambda" AS l2, rmse FROM curve2 WHERE rmse IS NOT NULL AND NOT isnan(rmse)
            ORDER BY rmse, "lambda" LIMIT 1)
"""


def _sweep4(fixed: bool) -> str:
    """The four-effect sweep over 0..20; year and genre penalties are the
    two-effect optimum when ``fixed``, else the swept value."""
    late = "(SELECT l2 FROM best2)" if fixed else "g.lam"
    return _SWEEP2 + f"""
, grid4 AS (SELECT CAST(i AS DOUBLE) AS lam FROM range(0, 21) t(i))
, m4 AS (SELECT movieId, sum(rating - mu) AS s, count(*) AS n FROM train_x CROSS JOIN mu GROUP BY movieId)
, x4 AS (SELECT x.*, g.lam, m4.s / (m4.n + g.lam) AS bm FROM train_x x CROSS JOIN grid4 g
         JOIN m4 ON x.movieId IS NOT DISTINCT FROM m4.movieId)
, u4 AS (SELECT lam, userId, sum(rating - mu - bm) / (count(*) + lam) AS bu
         FROM x4 CROSS JOIN mu GROUP BY lam, userId)
, xu4 AS (SELECT x4.*, u4.bu FROM x4 JOIN u4 ON u4.lam = x4.lam AND u4.userId IS NOT DISTINCT FROM x4.userId)
, y4 AS (SELECT g.lam, x.year, sum(x.rating - mu - x.bm - x.bu) / (count(*) + {late}) AS by
         FROM xu4 x CROSS JOIN mu JOIN grid4 g ON g.lam = x.lam GROUP BY g.lam, x.year)
, xy4 AS (SELECT xu4.*, y4.by FROM xu4 JOIN y4 ON y4.lam = xu4.lam AND y4.year IS NOT DISTINCT FROM xu4.year)
, ge4 AS (SELECT g.lam, x.genres, sum(x.rating - mu - x.bm - x.bu - x.by) / (count(*) + {late}) AS bg
          FROM xy4 x CROSS JOIN mu JOIN grid4 g ON g.lam = x.lam GROUP BY g.lam, x.genres)
, curve4 AS (
  SELECT g.lam AS "lambda",
         sqrt(avg((v.rating - (mu + m4.s / (m4.n + g.lam) + u4.bu + y4.by + ge4.bg)) ^ 2)) AS rmse
  FROM validation_x v CROSS JOIN mu CROSS JOIN grid4 g
  LEFT JOIN m4 ON v.movieId IS NOT DISTINCT FROM m4.movieId
  LEFT JOIN u4 ON u4.lam = g.lam AND u4.userId IS NOT DISTINCT FROM v.userId
  LEFT JOIN y4 ON y4.lam = g.lam AND y4.year IS NOT DISTINCT FROM v.year
  LEFT JOIN ge4 ON ge4.lam = g.lam AND ge4.genres IS NOT DISTINCT FROM v.genres
  GROUP BY g.lam)
, best4 AS (SELECT "lambda" AS l4, rmse FROM curve4 WHERE rmse IS NOT NULL AND NOT isnan(rmse)
            ORDER BY rmse, "lambda" LIMIT 1)
"""


SWEEP_MOVIE_USER_SQL = TRAINING_SPLIT_SQL + _SWEEP2 + " SELECT * FROM curve2"
SWEEP_FULL_SQL = TRAINING_SPLIT_SQL + _sweep4(True) + " SELECT * FROM curve4"
SWEEP_FULL_UNIFORM_SQL = TRAINING_SPLIT_SQL + _sweep4(False) + " SELECT * FROM curve4"
BEST_LAMBDA_SQL = TRAINING_SPLIT_SQL + _sweep4(True) + """
SELECT 'movie_user' AS model, l2 AS "lambda", rmse FROM best2
UNION ALL SELECT 'full', l4, rmse FROM best4
"""
_REG_CTES = _SWEEP2 + _effect_ctes("train", _TWO, "(SELECT l2 FROM best2)", "r")
REG_MOVIE_EFFECTS_SQL = TRAINING_SPLIT_SQL + _REG_CTES + " SELECT * FROM r0"
REG_USER_EFFECTS_SQL = TRAINING_SPLIT_SQL + _REG_CTES + " SELECT * FROM r1"
RMSE_REG_MOVIE_USER_SQL = TRAINING_SPLIT_SQL + _REG_CTES + " " + \
    _RMSE.format(_predict_sql("validation", _TWO, "r"))
_BEST_FULL_CTES = _sweep4(True) + _effect_ctes("train_x", _FULL, "(SELECT l4 FROM best4)", "b")
RMSE_FULL_SQL = TRAINING_SPLIT_SQL + _BEST_FULL_CTES + " " + \
    _RMSE.format(_predict_sql("validation_x", _FULL, "b"))
MODEL_COMPARISON_SQL = TRAINING_SPLIT_SQL + _BEST_FULL_CTES + _effect_ctes("train", _TWO, "0", "e") \
    + _effect_ctes("train", _TWO, "(SELECT l2 FROM best2)", "r") + f"""
SELECT '{METHOD_LABELS[0]}' AS method, rmse FROM ({_RMSE.format(_predict_sql("validation", [], "e"))})
UNION ALL SELECT '{METHOD_LABELS[1]}', rmse FROM ({_RMSE.format(_predict_sql("validation", ["movieId"], "e"))})
UNION ALL SELECT '{METHOD_LABELS[2]}', rmse FROM ({_RMSE.format(_predict_sql("validation", _TWO, "e"))})
UNION ALL SELECT '{METHOD_LABELS[3]}', rmse FROM ({_RMSE.format(_predict_sql("validation", _TWO, "r"))})
UNION ALL SELECT '{METHOD_LABELS[4]}', rmse FROM ({_RMSE.format(_predict_sql("validation_x", _FULL, "b"))})
"""
