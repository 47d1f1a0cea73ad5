"""The stratified holdout against a plain per-stratum ranking, and the
cold-start repair.  Ratings below are made up for the tests."""

import hashlib
import math
import random


from flickfit.operators.split import cold_start_repair, quartile_breaks, stratified_holdout
from flickfit.plans.dataset import build_split
from flickfit.plans.workspace import Workspace

SCHEMA = "userId bigint, movieId bigint, rating double, timestamp bigint"


def brute_force(rows, p=0.1, seed=1):
    """Sort each stratum by the seeded hash and keys; hold out the first ceil(n p)."""
    vals = sorted(r[2] for r in rows)
    n = len(vals)

    def q(prob):
        h = (n - 1) * prob
        k = math.floor(h)
        return vals[k] + (h - k) * (vals[min(k + 1, n - 1)] - vals[k])
    breaks = sorted({q(x) for x in (0, 0.25, 0.5, 0.75, 1)})[1:-1]
    strata = {}
    for r in rows:
        s = sum(1 for b in breaks if r[2] > b)
        strata.setdefault(s, []).append(r)
    out = []
    for s, members in strata.items():
        def key(r):
            text = ":".join([str(seed)] + [str(v) for v in r[:2] if v is not None])
            nulls = tuple((v is not None, v if v is not None else 0) for v in (r[0], r[1], r[3], r[2]))
            return (hashlib.md5(text.encode()).hexdigest(),) + nulls
        members = sorted(members, key=key)
        quota = -(-len(members) // 10)
        out += [tuple(r) + (s, i < quota) for i, r in enumerate(members)]
    return sorted(out, key=lambda t: tuple((v is None, v) for v in t))


def _made_up_ratings(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        rows.append((rnd.randint(1, 200), rnd.choice([None] + list(range(1, 60))),
                     rnd.choice([0.5, 1.0, 2.0, 3.0, 3.5, 4.0, 4.0, 4.5, 5.0, 5.0]),
                     rnd.choice([None, rnd.randint(1, 10**9)])))
    hot = (7, 42, 4.0, 123)          # one key holding a third of the rows
    rows += [hot] * (n // 2)
    return rows


def _result(df):
    return sorted((tuple(r) for r in df.select("userId", "movieId", "rating", "timestamp",
                                                "stratum", "held_out").collect()),
                  key=lambda t: tuple((v is None, v) for v in t))


def test_holdout_matches_plain_ranking_with_refinement(spark):
    rows = _made_up_ratings()
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    # a tiny exact-phase limit forces prefix refinement and copy numbering
    got = _result(stratified_holdout(df, max_exact_rows=3))
    assert got == brute_force(rows)


def test_holdout_independent_of_partitioning(spark):
    rows = _made_up_ratings(800, seed=3)
    a = _result(stratified_holdout(spark.createDataFrame(rows, SCHEMA).repartition(1)))
    b = _result(stratified_holdout(spark.createDataFrame(rows, SCHEMA).repartition(13, "userId")))
    assert a == b


def test_single_stratum_quota(spark):
    rows = [(i, i % 5, 4.0, i) for i in range(71)]
    out = stratified_holdout(spark.createDataFrame(rows, SCHEMA))
    assert out.select("stratum").distinct().count() == 1
    assert out.where("held_out").count() == 8


def test_quartile_breaks_interpolate(spark):
    df = spark.createDataFrame([(1, 1, v, 1) for v in (1.0, 2.0, 4.0, 5.0)], SCHEMA)
    assert quartile_breaks(df) == [1.0, 1.75, 3.0, 4.25, 5.0]


def test_cold_start_rows_return_to_training(spark):
    flagged = spark.createDataFrame([
        (1, 10, True), (1, 20, True),          # all of user 1 held out
        (2, 10, False), (2, 20, False), (2, 30, True),   # movie 30 unseen
        (3, 10, True), (3, 20, False),
        (4, None, True), (4, 20, False), (5, None, False),
    ], "userId bigint, movieId bigint, held_out boolean")
    warm = {(r["userId"], r["movieId"]) for r in cold_start_repair(flagged).where("warm").collect()}
    assert warm == {(3, 10), (4, None)}


def test_exploded_copies_are_written_when_first_read(spark, tmp_path):
    ratings = spark.createDataFrame([(u, m, float(1 + (u + m) % 5), 100 * u + m) for u in range(12) for m in range(8)], SCHEMA)
    catalog = spark.createDataFrame([(m, f"Film {m} (1990)", "Drama|War") for m in range(8)], "movieId bigint, title string, genres string")
    st = build_split(spark, ratings, catalog, Workspace(spark, str(tmp_path)))
    written = lambda: {p.name for p in (tmp_path / "flickfit").iterdir()}
    assert "split_rows" in written() and not written() & {"train_exploded", "validation_exploded", "unlabelled", "unlabelled_exploded"}
    assert st.train_exploded.count() == 2 * st.train.count() > 0
    assert st.train_exploded.count() and len(list((tmp_path / "flickfit" / "train_exploded").iterdir())) == 1
