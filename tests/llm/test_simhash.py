"""SimHash grouping against a brute-force comparison of all pairs."""

import random

import numpy as np
import xxhash

from flickfit.llm import simhash
from flickfit.llm.components import connected_components


def plain_fingerprint(text):
    words = [w for w in (text or "").translate(str.maketrans(
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\x0b\f\r", "abcdefghijklmnopqrstuvwxyz     ")).split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    """{id: least id reachable} for {id: fingerprint}."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if label[b] < label[a] and (prints[a] ^ prints[b]).bit_count() <= radius:
                    label[a], changed = label[b], True
    return label


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    words = ["Ab", "été", "c", "dd", "e f", "g.", "H", "i7"]
    texts = [None, "", "  \n", "Ab", "ab", "ab c dd", "ab c dd e", "\U0001f600 x\x0by"]
    for _ in range(40):
        base = [rng.choice(words) + str(rng.randrange(50)) for _ in range(rng.randrange(1, 400))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(4)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append("\n".join(copy))
    rows = [(7 * i % 1009, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == plain_groups(prints, 4)


def test_empty_table_null_ids_and_repeated_rows(spark):
    schema = "doc_id bigint, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "a b"), (None, "q r s")], schema)
    found = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert found == [(3, 3), (3, 3), (None, 3), (None, None)]


def test_bit_sliced_distances_for_every_radius():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2**63, 300, dtype=np.uint64)
    near = np.uint64(rng.integers(0, 2**63))
    values[:40] = near ^ (np.uint64(1) << rng.integers(0, 63, 40, dtype=np.uint64))
    distance = np.bitwise_count(values ^ near)
    rows = simhash.planes(values)
    for radius in (0, 1, 2, 3, 4, 7, 8, 30):
        planes = (row ^ simhash.ALL if int(near) >> i & 1 else row for i, row in enumerate(rows))
        mask = simhash.within(planes, radius, rows.shape[1])
        assert set(simhash._set_bits(mask, 300)) == set(np.flatnonzero(distance <= radius))


def test_links_in_small_large_and_divided_buckets(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centre = int(rng.integers(0, 2**62))
    prints = {i: int(v) for i, v in enumerate(rng.integers(0, 2**62, 200))}
    for i in range(200, 500):  # a dense group with chains that leave it
        flips = rng.choice(62, rng.integers(1, 6), replace=False)
        prints[i] = centre ^ sum(1 << int(b) for b in flips)
    prints = {i: v for v, i in {v: i for i, v in prints.items()}.items()}
    for block in (8192, 50):
        monkeypatch.setattr(simhash, "BLOCK", block)
        table = spark.createDataFrame(list(prints.items()), "id bigint, fingerprint bigint")
        found = {r.node: r.component for r in connected_components(simhash.near_links(table, 4)).collect()}
        assert {i: found.get(i, i) for i in prints} == plain_groups(prints, 4)
