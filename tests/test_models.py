"""Effect models on the hand-checkable example, sweeps and the joint fit.

The ratings are made up; expected values are exact fractions.
"""

from fractions import Fraction as Fr

import numpy as np
from pyspark.sql import functions as F
import pytest

from flickfit.operators.backfit import joint_effects
from flickfit.operators.effects import fit_effects
from flickfit.operators.enrich import explode_genres
from flickfit.operators.metrics import rmse
from flickfit.operators.scoring import collapse_predictions
from flickfit.operators.sweep import best_penalty, cross_validate, penalty_grid, sweep
from flickfit.plans.workspace import Workspace
from flickfit.functions.rounding import clamp_stars, round_to_step

MOVIES = {10: (1995, "Drama|War"), 20: (1995, "Drama"), 30: (1998, "Western")}
TRAIN = [(1, 10, 5.0), (1, 20, 4.0), (2, 10, 4.0), (2, 30, 2.0), (3, 20, 3.0), (3, 30, 3.0)]
VALID = [(1, 30, 3.5), (2, 20, 3.0), (3, 10, 4.5)]
SCHEMA = "userId bigint, movieId bigint, rating double, year int, genres string"


def _df(spark, rows):
    return spark.createDataFrame([(u, m, r) + MOVIES[m] for u, m, r in rows], SCHEMA)


def _close(a, b):
    return abs(a - float(b)) < 1e-12


def _effects(model, key):
    return {r[key]: r["effect"] for r in model.table(key).collect()}


def test_movie_and_user_effects_at_zero(spark):
    model = fit_effects(_df(spark, TRAIN), ["movieId", "userId"], 0.0, 3.5)
    assert _effects(model, "movieId") == {10: 1.0, 20: 0.0, 30: -1.0}
    assert _effects(model, "userId") == {1: 0.5, 2: -0.5, 3: 0.0}
    scored = model.predict(_df(spark, VALID))
    assert sorted(r["pred"] for r in scored.collect()) == [3.0, 3.0, 4.5]
    assert abs(rmse(scored).first()["rmse"] - 0.288675) < 1e-6


def test_regularised_effects(spark):
    model = fit_effects(_df(spark, TRAIN), ["movieId", "userId"], 1.0, 3.5)
    m, u = _effects(model, "movieId"), _effects(model, "userId")
    assert _close(m[10], Fr(2, 3)) and _close(m[20], 0) and _close(m[30], Fr(-2, 3))
    assert _close(u[1], Fr(4, 9)) and _close(u[2], Fr(-1, 3)) and _close(u[3], Fr(-1, 9))
    preds = {(r["userId"], r["movieId"]): r["pred"] for r in model.predict(_df(spark, VALID)).collect()}
    assert _close(preds[(1, 30)], Fr(59, 18)) and _close(preds[(2, 20)], Fr(19, 6))
    assert _close(preds[(3, 10)], Fr(73, 18))


def test_four_effects_on_exploded_rows(spark):
    keys = ["movieId", "userId", "year", "genres"]
    model = fit_effects(explode_genres(_df(spark, TRAIN)), keys, 1.0, 3.5)
    m, u = _effects(model, "movieId"), _effects(model, "userId")
    y, g = _effects(model, "year"), _effects(model, "genres")
    assert _close(m[10], Fr(4, 5)) and _close(m[30], Fr(-2, 3))
    assert _close(u[1], Fr(19, 40)) and _close(u[2], Fr(-43, 120)) and _close(u[3], Fr(-1, 9))
    assert _close(y[1995], Fr(73, 2520)) and _close(y[1998], Fr(-71, 1080))
    assert _close(g["Drama"], Fr(-11, 280)) and _close(g["War"], Fr(71, 945))
    assert _close(g["Western"], Fr(-71, 3240))
    scored = model.predict(explode_genres(_df(spark, VALID)))
    preds = {(r["movieId"], r["genres"]): r["pred"] for r in scored.collect()}
    assert _close(preds[(30, "Western")], Fr(2087, 648)) and _close(preds[(20, "Drama")], Fr(7891, 2520))
    assert _close(preds[(10, "Drama")], Fr(117, 28)) and _close(preds[(10, "War")], Fr(6491, 1512))
    assert abs(rmse(scored).first()["rmse"] - 0.245684) < 1e-6
    pairs = collapse_predictions(scored.select("userId", "movieId", "pred"))
    final = sorted(r[0] for r in pairs.select(clamp_stars(round_to_step("pred"))).collect())
    assert final == [3.0, 3.0, 4.0]


def test_null_levels_get_their_own_effect(spark):
    rows = [(1, 10, 4.0, None, "Drama"), (2, 10, 3.0, None, "Drama"), (1, 20, 2.0, 1990, "War")]
    df = spark.createDataFrame(rows, SCHEMA)
    model = fit_effects(df, ["movieId", "userId", "year"], 0.0, 3.0)
    assert None in _effects(model, "year")
    pred = model.predict(spark.createDataFrame([(2, 10, 3.0, None, "Drama")], SCHEMA)).first()["pred"]
    assert pred is not None


def test_unseen_user_is_not_scored(spark):
    model = fit_effects(_df(spark, TRAIN), ["movieId", "userId"], 0.0, 3.5)
    scored = model.predict(spark.createDataFrame([(9, 10, 3.0, 1995, "Drama")], SCHEMA))
    assert scored.first()["pred"] is None
    assert rmse(scored).first()["n_scored"] == 0


def test_sweep_equals_separate_fits(spark):
    rng = np.random.default_rng(3)
    rows = [(int(rng.integers(1, 30)), int(rng.integers(1, 15)), float(rng.integers(1, 11)) / 2)
            for _ in range(400)]
    train = spark.createDataFrame([(u, m, r, 1990 + m % 3, "Drama|War" if m % 2 else "Comedy")
                                   for u, m, r in rows[:330]], SCHEMA)
    valid = spark.createDataFrame([(u, m, r, 1990 + m % 3, "Drama|War" if m % 2 else "Comedy")
                                   for u, m, r in rows[330:]], SCHEMA)
    keys = ["movieId", "userId", "year", "genres"]
    grid = [0.0, 0.5, 2.0, 7.0]
    curve = {r["lambda"]: r["rmse"] for r in sweep(train, valid, 3.1, keys, grid, fixed={"year": 1.5}).collect()}
    for lam in grid:
        model = fit_effects(train, keys, [lam, lam, 1.5, lam], 3.1)
        assert abs(curve[lam] - rmse(model.predict(valid)).first()["rmse"]) < 1e-9


@pytest.mark.parametrize("fixed", [{}, {"year": 3.0, "genres": 0.25}])
def test_packed_sweep_equals_fits_on_exploded_rows(spark, fixed):
    rng = np.random.default_rng(4)
    texts = ["Drama|War", "Drama", None, "", "War|Drama|", "Drama|Drama", "Comedy"]
    rows = [(int(rng.integers(1, 30)), int(m), float(rng.integers(1, 11)) / 2, None if m == 5 else 1990 + int(m) % 3, texts[m % 7])
            for m in rng.integers(1, 15, 400)]
    rows += [(1, None, 2.0, None, None), (77, 3, 1.0, 1990, "Western")]  # a user and a genre of the validation rows only
    keys, grid = ["movieId", "userId", "year", "genres"], [i / 4 for i in range(41)]
    train, valid = spark.createDataFrame(rows[:330], SCHEMA), spark.createDataFrame(rows[330:], SCHEMA)
    curve = {r["lambda"]: r["rmse"] for r in sweep(train, valid, 3.1, keys, grid, fixed=fixed, packed=True).collect()}
    assert len(curve) == 41
    for lam in (0.0, 2.5, 10.0):
        model = fit_effects(explode_genres(train), keys, [fixed.get(k, lam) for k in keys], 3.1)
        assert curve[lam] == pytest.approx(rmse(model.predict(explode_genres(valid))).first()["rmse"], abs=1e-9)


def test_best_penalty_prefers_smaller_on_ties(spark):
    curve = spark.createDataFrame([(0.0, 0.9), (0.5, 0.8), (1.0, 0.8), (2.0, None), (3.0, float("nan"))],
                                  "lambda double, rmse double")
    assert best_penalty(curve) == (0.5, 0.8)
    assert len(penalty_grid(0, 10, 0.25)) == 41 and penalty_grid(0, 10, 0.25)[-1] == 10.0


def test_joint_fit_is_the_ridge_minimiser(spark):
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(600):
        m = int(rng.integers(1, 25))
        year = None if m == 3 else 1980 + m % 5
        for g in (["Drama", "War"] if m % 3 == 0 else [None] if m == 4 else ["Comedy"]):
            rows.append((int(rng.integers(1, 40)), m, float(rng.integers(1, 11)) / 2, year, g))
    df = spark.createDataFrame(rows, SCHEMA)
    keys, labels = ["movieId", "userId", "year", "genres"], ["movie", "user", "year", "genre"]
    got = {(r["effect"], r["level"]): r["b"] for r in
           joint_effects(df, keys, labels, 14.0, 3.0, Workspace(spark)).collect()}
    index = {}
    cols = []
    position = {"movieId": 1, "userId": 0, "year": 3, "genres": 4}
    for k, lab in zip(keys, labels):
        col = [(lab, None if r[position[k]] is None else str(r[position[k]])) for r in rows]
        for c in col:
            index.setdefault(c, len(index))
        cols.append([index[c] for c in col])
    X = np.zeros((len(rows), len(index)))
    for c in cols:
        X[np.arange(len(rows)), c] += 1
    y = np.array([r[2] for r in rows]) - 3.0
    exact = np.linalg.solve(X.T @ X + 14 * np.eye(len(index)), X.T @ y)
    assert set(got) == set(index)
    for key, i in index.items():
        assert got[key] == pytest.approx(exact[i], abs=1e-5)


def test_joint_fit_with_very_active_users(spark):
    rng = np.random.default_rng(6)
    users, movies = rng.integers(0, 4, 20_000), rng.integers(0, 30, 20_000)
    rows = [(int(u), int(m), float(rng.integers(1, 11) / 2 + u / 2), 1980 + int(m) % 4, "Drama" if m % 3 else "War")
            for u, m in zip(users, movies)]
    df = spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, year int, genres string")
    keys = ["movieId", "userId", "year", "genres"]
    found = {(r["effect"], r["level"]): r["b"] for r in joint_effects(df, keys, keys, 14.0, 3.0, Workspace(spark)).collect()}
    index = {key: i for i, key in enumerate(found)}
    X = np.zeros((len(rows), len(index)))
    for k, r in enumerate(rows):
        for name, value in zip(("userId", "movieId", "year", "genres"), (r[0], r[1], r[3], r[4])):
            X[k, index[name, str(value)]] += 1
    exact = np.linalg.solve(X.T @ X + 14 * np.eye(len(index)), X.T @ (np.array([r[2] for r in rows]) - 3.0))
    assert max(abs(found[key] - exact[i]) for key, i in index.items()) < 1e-4
    with pytest.raises(RuntimeError):
        joint_effects(df, keys, keys, 14.0, 3.0, Workspace(spark), tol=1e-9, max_steps=1)


def test_cross_validation_matches_separate_fold_fits(spark):
    from flickfit.plans.models import cross_validated_lambda
    from flickfit.plans.dataset import split_for
    from tests.conftest import data_dir
    folder = data_dir("sf0.001")
    out = cross_validated_lambda(spark, folder).collect()
    assert len(out) == 41 and sum(r["chosen"] for r in out) == 1
    best = min(out, key=lambda r: (r["rmse"], r["lambda"]))
    assert best["chosen"]
    train = split_for(spark, folder).train.withColumn(
        "_fold", F.pmod(F.xxhash64(F.lit("fold"), "userId", "movieId"), F.lit(5)))
    scores = []
    for k in range(5):
        fit_rows, tune_rows = train.where(F.col("_fold") != k), train.where(F.col("_fold") == k)
        mu_k = fit_rows.agg(F.avg("rating")).first()[0]
        model = fit_effects(fit_rows, ["movieId", "userId"], 2.0, mu_k)
        scores.append(rmse(model.predict(tune_rows)).first()["rmse"])
    row = next(r for r in out if r["lambda"] == 2.0)
    assert row["rmse"] == pytest.approx(sum(scores) / 5, rel=1e-9)


class _RowCounts(Workspace):
    """A workspace that notes how many rows each table has."""
    def write(self, df, name):
        table = super().write(df, name)
        self.__dict__.setdefault("rows", {})[name] = table.count()
        return table


def test_cross_validation_stores_nothing_for_each_user(spark):
    rng = np.random.default_rng(7)
    rows = [(u, int(m), float(rng.integers(1, 11)) / 2, int(rng.integers(1, 6))) for u in range(600) for m in rng.integers(0, 9, 4)]
    df = spark.createDataFrame(rows + [(1, None, 2.0, 3)], "userId bigint, movieId bigint, rating double, fold bigint")
    ws = _RowCounts(spark)
    whole = {(r["lambda"], r["fold"]): r for r in cross_validate(df, [0.0, 2.0], ws).collect()}
    assert len(whole) == 10 and max(ws.rows.values()) < 600
    for k in range(1, 6):
        fit_rows, tune_rows = df.where(F.col("fold") != k), df.where(F.col("fold") == k)
        model = fit_effects(fit_rows, ["movieId", "userId"], 2.0, fit_rows.agg(F.avg("rating")).first()[0])
        expected = rmse(model.predict(tune_rows)).first()
        assert whole[2.0, k]["n_scored"] == expected["n_scored"]
        assert whole[2.0, k]["rmse"] == pytest.approx(expected["rmse"], rel=1e-9)


def test_sweep_stores_nothing_for_each_user(spark):
    rng = np.random.default_rng(8)
    rows = [(None if u == 5 else u, int(m), float(rng.integers(1, 11)) / 2, 1990 + int(m) % 3, "Drama|War" if m % 2 else "Comedy")
            for u in range(600) for m in rng.integers(0, 9, 40 if u == 7 else 4)]
    train, valid = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(rows[::5], SCHEMA)
    keys, ws = ["movieId", "userId", "year", "genres"], _RowCounts(spark)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # users lie across batches
    try:
        curve = {r["lambda"]: r["rmse"] for r in sweep(train, valid, 3.1, keys, [1.0, 4.0], ws=ws, packed=True).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert max(ws.rows.values()) < 600
    for lam, found in curve.items():
        model = fit_effects(explode_genres(train), keys, lam, 3.1)
        assert found == pytest.approx(rmse(model.predict(explode_genres(valid))).first()["rmse"], abs=1e-9)


def test_sweep_adds_up_by_genre_however_many_genre_texts_there_are(spark):
    rng = np.random.default_rng(9)
    texts = ["|".join(g for i, g in enumerate("ABCDEFG") if m >> i & 1) for m in range(1, 128)] + ["A|A", "", None]
    rows = [(u, m, float(rng.integers(1, 11)) / 2, 1990, texts[m]) for u in range(60) for m in map(int, rng.integers(0, len(texts), 12))]
    train, valid = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(rows[::5], SCHEMA)
    keys, ws = ["movieId", "userId", "year", "genres"], _RowCounts(spark)
    found = sweep(train, valid, 3.1, keys, [2.0], ws=ws, packed=True).first()["rmse"]
    assert ws.rows["sweep_errors"] == 9  # seven genres, the empty one and NULL
    model = fit_effects(explode_genres(train), keys, 2.0, 3.1)
    assert found == pytest.approx(rmse(model.predict(explode_genres(valid))).first()["rmse"], abs=1e-9)


def test_four_effect_model_is_fitted_without_exploded_training_rows(spark):
    from dataclasses import replace
    from flickfit.plans.dataset import split_for
    from flickfit.plans.models import FINAL_PENALTY, FULL, fitted
    from tests.conftest import data_dir
    st = split_for(spark, data_dir("sf0.001"))
    packed_only = replace(st, paths={k: v for k, v in st.paths.items() if k != "train_exploded"}, memo={})
    model, expected = fitted(spark, packed_only, "final"), fit_effects(st.train_exploded, FULL, FINAL_PENALTY, st.mu)
    for key in FULL:
        found = {r[key]: (r["effect"], r["n"]) for r in model.table(key).collect()}
        rows = expected.table(key).collect()
        assert len(rows) == len(found)
        assert all(found[r[key]] == (pytest.approx(r["effect"], abs=1e-9), r["n"]) for r in rows)


def test_joint_fit_stores_no_table_of_users_for_each_step(spark):
    rows = [(m, u, 2000 + m % 3, "Drama|War" if m % 2 else "Drama", float((u * m) % 5 + 1))
            for u in range(200) for m in range(1 + u % 3, 8, 2)]
    df = spark.createDataFrame(rows, "movieId bigint, userId bigint, year int, genres string, rating double")
    sizes = []

    class Counting(Workspace):
        def write(self, df, name):
            written = super().write(df, name)
            sizes.append((name, written.where("true").count()))
            return written

    joint_effects(df, ["movieId", "userId", "year", "genres"], ["movie", "user", "year", "genre"], 14.0, 3.0, Counting(spark))
    assert [name for name, n in sizes if n >= 200] == ["joint_effects"]
