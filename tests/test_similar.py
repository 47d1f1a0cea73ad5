"""Similar items against a plain computation over all pairs."""

import math
import random
from collections import defaultdict

import pytest

from flickfit.operators import similar
from flickfit.plans.workspace import Workspace


def plain(ratings, k, shrink):
    by_user = defaultdict(dict)
    for user, item, r in ratings:
        by_user[user][item] = r
    sums = defaultdict(lambda: [0, 0.0, 0.0, 0.0])
    for rated in by_user.values():
        mean = sum(rated.values()) / len(rated)
        for a, x in rated.items():
            for b, y in rated.items():
                if a != b:
                    for i, v in enumerate((1, (x - mean) * (y - mean), (x - mean) ** 2, (y - mean) ** 2)):
                        sums[a, b][i] += v
    found = defaultdict(list)
    for (a, b), (n, xy, xx, yy) in sums.items():
        if min(xx, yy) >= 1e-12 and round(xy / math.sqrt(xx * yy) * n / (n + shrink), 9) > 0:
            found[a].append((-round(xy / math.sqrt(xx * yy) * n / (n + shrink), 9), b, n))
    return {(a, i + 1): (b, -s, n) for a, near in found.items() for i, (s, b, n) in enumerate(sorted(near)[:k])}


def test_similar_items_match_all_pairs(spark, monkeypatch):
    rng = random.Random(18)
    ratings = [(u, i, rng.choice([1.0, 2.5, 3.0, 4.5]) + i % 3 * (u % 2)) for u in range(80)
               for i in rng.sample(range(100, 140), 1 + u % 12)]
    ratings += [(999, i, float(i % 5)) for i in range(100, 140)]  # one user rated everything
    ratings += [(1000, i, 3.0) for i in range(138, 145)]          # the same rating for all: no direction
    table = lambda rows: spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double")
    ws = Workspace(spark)
    expected = plain(ratings, 5, 14)
    for block, task_rows in ((1024, 10**6), (7, 60)):
        out = similar.similar_items(table(ratings), ws, k=5, block=block, task_rows=task_rows)
        got = {(r.movieId, r.rank): (r.similar_movieId, r.similarity, r.n_common) for r in out.collect()}
        assert got.keys() == expected.keys()
        for key, (other, similarity, n) in expected.items():
            assert got[key][0] == other and got[key][2] == n
            assert got[key][1] == pytest.approx(similarity, abs=2e-9)
    assert similar.similar_items(table([]), ws).count() == 0


def test_sums_do_not_depend_on_the_chunks(monkeypatch):
    import numpy as np
    import pandas as pd
    rng = np.random.default_rng(19)
    side = lambda n: pd.DataFrame({"user": np.sort(rng.integers(0, 30, n)), "place": rng.integers(0, 8, n), "dev": rng.normal(size=n)})
    left, right = side(90), side(70)
    whole = similar._pair_sums(left, right, 8)
    monkeypatch.setattr(similar, "CHUNK_PAIRS", 5)
    assert np.allclose(similar._pair_sums(left, right, 8), whole)
    assert whole[0].sum() == sum((right["user"] == u).sum() for u in left["user"])
    assert not similar._pair_sums(left.iloc[:0], right, 8).any() and not similar._pair_sums(left, right.iloc[:0], 8).any()


def test_users_are_sent_only_to_groups_of_their_items(spark):
    users = spark.createDataFrame([(1, [5, 107, 207, 300], [0.5, -0.5, 0.0, 0.0]), (2, [5, 6], [1.0, -1.0])],
                                  "user bigint, nos array<int>, devs array<double>")
    sent = similar._by_group(users, [5, 6], 100)
    assert sorted((r.user, r.group) for r in sent.collect()) == [(1, 0), (1, 7)]
