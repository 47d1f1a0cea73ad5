"""Perfect hashes, and source differences against exact arithmetic in memory."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from flickfit.llm import divergence

LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(docs, least, top):
    rows = [((lang or ""), (source or ""), [t.translate(LETTERS) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")])
            for text, lang, source in docs]
    out = set()
    for lang in {r[0] for r in rows}:
        spread = Counter(t for r in rows if r[0] == lang for t in set(r[2]))
        kept = {t for t, n in spread.items() if n >= least}
        counts = defaultdict(Counter)
        for _, source, terms in (r for r in rows if r[0] == lang):
            counts[source].update(t for t in terms if t in kept)
        whole = sum(counts.values(), Counter())
        rate = lambda c, t: 1 + 10**9 * (c[t] + 5) // (sum(c.values()) + 5 * len(kept))
        for s, c in counts.items():
            pairs = [(-sum(abs(rate(c, t) - rate(d, t)) for t in kept), o.encode()) for o, d in counts.items() if o != s]
            more = [(rate(whole, t) - rate(c, t), t.encode()) for t in kept if c[t] and rate(c, t) > rate(whole, t)]
            for part, found in ("pair", sorted(pairs)), ("term", sorted(more)[:top]):
                out |= {(lang, s, part, item.decode(), -v, k) for k, (v, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("limits", [{}, {"SHARD": 7, "BROADCAST_BYTES": 900, "HELD_TERMS": 20, "HELD_SLOTS": 30}])
def test_equals_plain_version(spark, monkeypatch, limits):
    rng = random.Random(12)
    words = ["Ünder", "ünder", "tree", "TREE", "a1b", "x-y", "日本語", "\xa0", "d'or", "𝒳", "über"] + [f"{a}{b}" for a in "abcdefgh" for b in "klmnop"]
    docs = [(" ".join(rng.choices(words, weights=[1 / (k + 1) for k in range(len(words))], k=rng.randrange(40))),
             rng.choice(["en", "de", None, ""]), rng.choice(["web", "books", None, "", "é"])) for _ in range(400)]
    docs += [(None, "en", "nothing"), ("rare", "fr", "a"), ("", "fr", "b"), ("tree " * 100_000, "en", "web"), docs[0], docs[0]]
    for name, value in limits.items():
        monkeypatch.setattr(divergence, name, value)
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "text string, lang string, source string, part string, n int")
    found = [tuple(r) for r in divergence.diverging_sources(table.repartition(3), min_documents=8, top=6).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain(docs, 8, 6)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.diverging_sources(docs).count() == 0


def test_perfect_hash():
    keys = [f"term{k}é".encode() for k in range(20_000)]
    made = divergence.PerfectHash.build(keys)
    made = divergence.PerfectHash.unpacked(*made.packed(), made.stored.to_pylist())
    hashes = lambda terms: np.array([xxhash.xxh64_intdigest(t, 42) for t in terms], np.uint64)
    slots = made.slots(keys, hashes(keys))
    assert sorted(slots) == list(range(len(keys)))
    assert [made.stored[int(k)].as_py() for k in slots[:50]] == keys[:50]
    others = [f"other{k}".encode() for k in range(20_000)]
    assert (made.slots(others, hashes(others)) == -1).all()


def test_terms_with_equal_hashes_are_listed(monkeypatch):
    monkeypatch.setattr(divergence.xxhash, "xxh64_intdigest", lambda key, seed: len(key))
    keys = [b"a", b"b", b"ccc"]
    made = divergence.PerfectHash.build(keys)
    hashes = np.array([1, 1, 3, 1], np.uint64)
    slots = made.slots([*keys, b"d"], hashes)
    assert sorted(slots[:3]) == [0, 1, 2] and slots[3] == -1


def test_rates_are_exact():
    rng = random.Random(13)
    whole = [rng.randrange(2, 9 * 10**15) for _ in range(1000)]
    n = [rng.randrange(w) for w in whole]
    assert divergence.rates(np.array(n), np.array(whole)).tolist() == [1 + 10**9 * a // b for a, b in zip(n, whole)]
