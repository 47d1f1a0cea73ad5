"""Histograms, densifying, quantiles, ranking, smoothing, newest-row rules
and distinct counts, against brute-force versions.  Data are made up."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flickfit.operators.densify import densify
from flickfit.operators.histogram import histogram
from flickfit.operators.profile import approx_column_summary, column_summary, distinct_counts
from flickfit.operators.quantiles import column_quantiles, order_statistics, quantiles
from flickfit.operators.ranking import global_row_number
from flickfit.operators.smoothing import loess, loess_band
from flickfit.plans.quality import current_ratings, merge_delivered


def test_histogram_bins_centred_on_multiples(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 0.5, 1.0, 2.0)], "x double")
    rows = [tuple(r) for r in histogram(df, "x", 3).orderBy("bin").collect()]
    assert [(b, n) for b, _, _, n in rows] == [(0, 2), (1, 1), (2, 1)]
    assert rows[0][1:3] == (-0.5, 0.5)


def test_histogram_counts_sum_and_constant_values(spark):
    rnd = random.Random(1)
    vals = [rnd.uniform(-3, 7) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    out = histogram(df, "x", 30).collect()
    assert sum(r["n"] for r in out) == 500
    bins = sorted(r["bin"] for r in out)
    assert bins == list(range(bins[0], bins[-1] + 1))
    const = histogram(spark.createDataFrame([(2.0,), (2.0,)], "x double"), "x", 30).collect()
    assert [(r["bin"], r["n"]) for r in const] == [(20, 2)]


def test_densify_fills_years_and_genres(spark):
    counts = spark.createDataFrame([(1995, "Drama", 3), (1998, "War", 2)], "year int, genres string, n bigint")
    dense = {(r["year"], r["genres"]): r["n"] for r in densify(counts).collect()}
    assert len(dense) == 8 and dense[(1996, "Drama")] == 0 and dense[(1995, "Drama")] == 3
    assert sum(dense.values()) == 5
    observed = {(r["year"], r["genres"]) for r in densify(counts, fill_periods=False).collect()}
    assert observed == {(1995, "Drama"), (1995, "War"), (1998, "Drama"), (1998, "War")}


def test_quantiles_match_numpy(spark):
    rnd = random.Random(2)
    vals = [rnd.choice([1.0, 1.0, 2.5, 1e9, -7.0]) * rnd.random() for _ in range(2000)] + [None] * 5
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    clean = np.array([v for v in vals if v is not None])
    probs = [0, 0.1, 0.25, 0.5, 0.75, 0.99, 1]
    got = quantiles(df, "x", probs)
    assert got == pytest.approx(list(np.quantile(clean, probs)), rel=1e-12, abs=1e-9)
    ranks = order_statistics(df, {"x": [1, 500, 2000]})["x"]
    srt = np.sort(clean)
    assert ranks == {1: srt[0], 500: srt[499], 2000: srt[1999]}
    four = spark.createDataFrame([(v,) for v in (1.0, 2.0, 4.0, 5.0)], "x double")
    assert quantiles(four, "x", [0.25, 0.5, 0.75]) == [1.75, 3.0, 4.25]


def test_quantiles_of_several_columns(spark):
    rnd = random.Random(3)
    rows = [(rnd.randrange(10**12), rnd.choice([None, float("nan"), 1.0, 2.0, 3.5]), None) for _ in range(3000)]
    df = spark.createDataFrame(rows, "stamp bigint, stars double, nothing double")
    probs = [0, 0.25, 0.5, 0.75, 0.999, 1]
    got = column_quantiles(df, ["stamp", "stars", "nothing"], probs)
    assert got["stamp"] == pytest.approx(list(np.quantile([r[0] for r in rows], probs)), rel=1e-12)
    assert got["stars"] == list(np.quantile([r[1] for r in rows if r[1] is not None and r[1] == r[1]], probs))
    assert got["nothing"] == [None] * 6
    assert column_quantiles(df.limit(0), ["stamp"], [0.5]) == {"stamp": [None]}


def test_global_row_number_matches_sort(spark):
    rnd = random.Random(4)
    rows = [(i, rnd.randint(0, 30)) for i in range(300)]
    df = spark.createDataFrame(rows, "k bigint, n bigint").repartition(5)
    ranked = global_row_number(df, [F.col("n").desc(), F.col("k").asc()])
    got = {r["k"]: r["rank"] for r in ranked.collect()}
    expected = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda t: (-t[1], t[0])))}
    assert got == expected


def _brute_loess(xs, ys, span=0.75):
    n = len(xs)
    q = math.floor(span * n)
    out = {}
    for x in xs:
        d = np.abs(np.array(xs) - x)
        h = np.sort(d)[q - 1]
        w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0)
        if (w > 0).sum() < 3:
            out[x] = None
            continue
        X = np.vstack([np.ones(n), np.array(xs) - x, (np.array(xs) - x) ** 2]).T
        beta = np.linalg.solve(X.T @ (w[:, None] * X), X.T @ (w * np.array(ys)))
        out[x] = beta[0]
    return out


def test_loess_matches_weighted_least_squares(spark):
    rnd = random.Random(5)
    xs = sorted(rnd.sample(range(1915, 2009), 40))
    ys = [3 + 0.01 * (x - 1950) + rnd.gauss(0, 0.2) for x in xs]
    df = spark.createDataFrame(list(zip(xs, ys)), "year int, avg_rating double")
    got = {r["year"]: r["fit"] for r in loess(df).collect()}
    expected = _brute_loess(xs, ys)
    for x in xs:
        assert got[x] == pytest.approx(expected[x], abs=1e-9)


def test_loess_reproduces_a_quadratic(spark):
    xs = list(range(1950, 1970))
    df = spark.createDataFrame([(x, 0.002 * (x - 1960) ** 2 - 0.01 * x + 30.0) for x in xs],
                               "year int, avg_rating double")
    for r in loess_band(df).collect():
        assert r["fit"] == pytest.approx(0.002 * (r["year"] - 1960) ** 2 - 0.01 * r["year"] + 30.0, abs=1e-8)
        assert r["se"] == pytest.approx(0.0, abs=1e-6)


def _brute_band(xs, ys, places, span=0.75):
    """Fit and standard error at ``places`` from the weights of all points."""
    xs, ys = np.array(xs, float), np.array(ys)

    def weights(x):
        d = np.abs(xs - x)
        h = np.sort(d)[math.floor(span * len(xs)) - 1]
        w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0)
        powers = np.vander(xs - x, 3, increasing=True)
        return np.linalg.solve(powers.T @ (w[:, None] * powers), powers.T * w)[0]
    smoother = np.array([weights(x) for x in xs])
    free = len(xs) - 2 * np.trace(smoother) + np.sum(smoother ** 2)
    sigma = math.sqrt(np.sum((ys - smoother @ ys) ** 2) / free)
    return {x: (weights(x) @ ys, sigma * np.linalg.norm(weights(x))) for x in places}


def test_loess_band_by_group_and_on_a_grid(spark):
    rnd = random.Random(6)
    groups = {name: [(x, 3 + 0.02 * (x - 1960) + rnd.gauss(0, 0.3)) for x in sorted(rnd.sample(range(1930, 2009), n))]
              for name, n in (("Drama", 50), (None, 12))}
    rows = [(name, x, y) for name, points in groups.items() for x, y in points] + [("War", 1950, 3.0), ("War", None, 2.0)]
    df = spark.createDataFrame(rows, "genres string, year int, avg_rating double")
    for grid in (None, 9):
        band = loess_band(df, by=["genres"], grid=grid).collect()
        fits = {(r.genres, r.year): r.fit for r in loess(df, by=["genres"], grid=grid).collect()}
        for name, points in groups.items():
            xs, ys = zip(*points)
            places = xs if grid is None else [float(x) for x in np.linspace(xs[0], xs[-1], grid)]
            expected = _brute_band(xs, ys, places)
            got = {r.year: r for r in band if r.genres == name}
            assert sorted(got) == pytest.approx(sorted(expected))
            for (x, (fit, se)), (_, r) in zip(sorted(expected.items()), sorted(got.items())):
                assert (r.fit, r.se) == pytest.approx((fit, se), abs=1e-8)
                assert r.upper - r.lower == pytest.approx(2 * 1.959963984540054 * se, abs=1e-8)
                assert fits[(name, r.year)] == r.fit
        assert all(r.fit is None and r.se is None for r in band if r.genres == "War")


def test_current_rating_rules(spark):
    import datetime as dt
    t0 = dt.datetime(2000, 1, 1)
    rows = [
        (1, 10, 3.0, 100, t0), (1, 10, 4.0, 200, t0), (1, 10, 5.0, None, t0 + dt.timedelta(days=9)),
        (2, 10, 2.0, 100, t0), (2, 10, 2.5, 100, t0 + dt.timedelta(days=1)),
        (3, 10, float("nan"), 900, t0), (3, 10, 1.0, 5, t0), (3, None, 4.0, 5, t0),
        (4, 10, 7.0, 1, t0), (4, 10, 7.0, 1, t0),
    ]
    df = spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, timestamp bigint, "
                                     "received_at timestamp")
    got = {(r["userId"], r["movieId"]): (r["rating"], r["timestamp"]) for r in current_ratings(df).collect()}
    assert got == {(1, 10): (4.0, 200), (2, 10): (2.5, 100), (3, 10): (1.0, 5), (4, 10): (7.0, 1)}
    delivered = spark.createDataFrame([("b.dat", 2, 1, 10, 1.5, 200), ("a.dat", 9, 1, 10, 2.0, 200),
                                       ("a.dat", 1, 5, 10, 3.0, 50)],
                                      "source_file string, line_no bigint, userId bigint, movieId bigint, "
                                      "rating double, timestamp bigint")
    merged = merge_delivered(current_ratings(df), delivered)
    again = merge_delivered(merged, delivered)
    first = sorted(tuple(r) for r in merged.collect())
    assert first == sorted(tuple(r) for r in again.collect())
    assert (1, 10, 1.5, 200) in first and (5, 10, 3.0, 50) in first


def test_distinct_counts_count_null_once(spark):
    df = spark.createDataFrame([(1, 1), (1, None), (2, None)], "u bigint, m bigint")
    assert tuple(distinct_counts(df, {"a": "u", "b": "m"}).first()) == (2, 2)


def test_column_summary_text_and_numeric(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (4, "b"), (5, "c"), (None, "d")], "v bigint, t string")
    rows = {r["column_name"]: r for r in column_summary(df).collect()}
    assert (rows["v"]["q1"], rows["v"]["median"], rows["v"]["q3"]) == (1.75, 3.0, 4.25)
    assert rows["v"]["n"] == 5 and rows["v"]["n_missing"] == 1 and rows["v"]["mean"] == 3.0
    assert rows["t"]["n_missing"] == 1 and rows["t"]["min"] is None and rows["t"]["q1"] is None
    approx = {r["column_name"]: r for r in approx_column_summary(df).collect()}
    assert approx["v"]["median"] in (2.0, 4.0) and approx["v"]["min"] == 1.0
