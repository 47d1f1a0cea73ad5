"""Nearest codes against all distances."""

import random

import numpy as np

from flickfit.llm import neighbours


def plain(rows, queries, k):
    out = {}
    for q, code in queries:
        near = sorted((((code ^ c) & (2**64 - 1)).bit_count(), i) for i, c in rows if i != q)[:k]
        out[q] = [(i, d) for d, i in near]
    return out


def test_matches_all_distances(spark, monkeypatch):
    rng = random.Random(14)
    centre = rng.getrandbits(63)
    rows = [(i, rng.getrandbits(64) - 2**63) for i in range(300)]
    rows += [(300 + i, centre ^ (1 << rng.randrange(60)) ^ (1 << rng.randrange(60))) for i in range(150)]
    rows += [(500 + i, centre) for i in range(40)]
    queries = [r for r in rows if r[0] % 10 == 0]
    for codes, asked in ((1 << 16, 1 << 13), (100, 7)):
        monkeypatch.setattr(neighbours, "CODES", codes)
        monkeypatch.setattr(neighbours, "QUERIES", asked)
        table = lambda r: spark.createDataFrame(r + r[:3] + [(None, 1), (9999, None)], "id bigint, code bigint")
        found = {}
        for r in neighbours.nearest_codes(table(rows), table(queries), 7).orderBy("query_id", "rank").collect():
            found.setdefault(r.query_id, []).append((r.neighbour_id, r.distance))
        assert found == plain(rows, queries, 7)
    few = neighbours.nearest_codes(table(rows[:3]), table(rows[:1]), 7)
    assert few.count() == 2
    assert neighbours.nearest_codes(table(rows).limit(0), table(queries), 7).count() == 0


def test_index_of_long_codes_with_repeated_ids():
    rng = np.random.default_rng(17)
    codes = rng.integers(0, 1 << 16, (400, 5), dtype=np.uint16)
    codes[100:200] = codes[0] ^ (1 << rng.integers(0, 16, (100, 5))).astype(np.uint16)
    ids = rng.integers(0, 250, 400)
    index = neighbours.SegmentIndex(ids, codes)
    for i in range(0, 400, 9):
        for k in (1, 6, 300):
            least = {}
            for j in range(400):
                if ids[j] != ids[i]:
                    d = int(np.bitwise_count(codes[i] ^ codes[j]).sum())
                    least[ids[j]] = min(d, least.get(ids[j], 99))
            places, distance = index.nearest(codes[i], k, ids[i])
            assert list(zip(distance, ids[places])) == sorted((d, j) for j, d in least.items())[:k]


def cosine_neighbours(vectors, queries, k):
    """Ids of the most similar vectors by all cosines."""
    ids, units = np.array(list(vectors)), np.array(list(vectors.values()))
    units = units / np.linalg.norm(units, axis=1, keepdims=True)
    out = {}
    for q in queries:
        order = np.argsort(-(units @ units[list(ids).index(q)]), kind="stable")
        out[q] = [int(i) for i in ids[order] if i != q][:k]
    return out


def test_recall_of_true_neighbours(spark):
    rng = np.random.default_rng(16)
    vectors = {i: v for i, v in enumerate(rng.normal(size=(6000, 64)))}  # random vectors are the hardest case
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "id bigint, vector array<double>")
    queries = [i for i in vectors if i % 200 == 0]
    found = {}
    for r in neighbours.nearest_vectors(table, table.where("id % 200 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.neighbour_id)
        a, b = vectors[r.query_id], vectors[r.neighbour_id]
        assert abs(r.similarity - a @ b / np.linalg.norm(a) / np.linalg.norm(b)) < 1e-6
    true = cosine_neighbours(vectors, queries, 10)
    assert {len(f) for f in found.values()} == {10}
    assert sum(len(set(found[q]) & set(true[q])) for q in queries) >= 0.95 * 10 * len(queries)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 1.0]), (4, [float("nan"), None]), (5, None), (6, []),
            (None, [1.0, 1.0]), (7, [1.0, 0.0, 0.0]), (8, [-1e300, 1.0])]
    table = spark.createDataFrame(rows, "id bigint, vector array<double>")
    found = neighbours.nearest_vectors(table, table.where("id in (1, 4, 5)"), k=3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.neighbour_id, round(r.similarity, 6)) for r in found] == [
        (1, 2, 1.0), (1, 3, 0.0), (1, 4, 0.0), (4, 1, 0.0), (4, 2, 0.0), (4, 3, 0.0)]
    assert neighbours.nearest_vectors(table.limit(0), table).count() == 0
