"""Repeat removal against a dictionary of all windows."""

import random

import numpy as np
import pyarrow as pa

from flickfit.llm import repeats


def plain(rows, length):
    """{id: (bytes, removed, spans, kept)} by looking up every window."""
    seen, out = {}, {}
    for i, text in sorted(rows.items()):
        data = (text or "").encode()
        gone = [False] * len(data)
        for s in range(len(data) - length + 1):
            if seen.setdefault(data[s:s + length], (i, s)) != (i, s):
                gone[s:s + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def sample(rng, length):
    letters = "ab é\n\U0001f600cdefgh"
    word = lambda n: "".join(rng.choice(letters) for _ in range(n))
    shared = [word(rng.randrange(length - 5, 3 * length)) for _ in range(6)]
    texts = ["", None, "a" * (5 * length), "ab" * (3 * length), "a" * (4 * length), word(length), shared[0], shared[0]]
    for _ in range(60):
        texts.append("".join(rng.choice([word(rng.randrange(90)), rng.choice(shared)]) for _ in range(rng.randrange(6))))
    texts += texts[20:30] + [t + "x" for t in texts[30:40]]
    return {(31 * k + 5) % 997: t for k, t in enumerate(texts)}


def check(spark, rows, length):
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows.items()], "doc_id bigint, text string, kept string")
    found = {r.row.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
             for r in repeats.remove_repeats(docs, length=length).collect()}
    assert found == plain(rows, length)


def test_matches_a_lookup_of_all_windows(spark):
    for seed, length in ((1, 100), (2, 24), (3, 41)):
        check(spark, sample(random.Random(seed), length), length)


def test_short_runs_repeat_themselves(spark):
    rng = random.Random(9)
    check(spark, {1: "-" * 150}, 100)
    # made-up words, one for each run, so that no run shares a window with another
    words = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(4 + k % 70)) for k in range(140)]
    check(spark, {k: (w * 60)[:101 + k] for k, w in enumerate(words)} | {200 + k: chr(600 + k) * (51 + k) for k in range(70)}, 100)


def test_wide_keys_and_small_steps_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(repeats, "WIDE", 1)
    check(spark, sample(random.Random(4), 30), 30)


def test_segments_do_not_depend_on_the_step(monkeypatch):
    data = np.frombuffer(random.Random(6).randbytes(3000), np.uint8)
    offsets = np.array([0, 0, 40, 1200, 1290, 3000])

    def keys():
        text, start, size, key, *_ = repeats.segments(data, offsets, 100)
        return {(int(t), int(s) + k): int(h) for t, s, n, h in zip(text, start, size, key) for k in range(n)}

    whole = keys()
    assert len(whole) == 1061 + 1611
    monkeypatch.setattr(repeats, "STEP", 128)
    assert keys() == whole


def test_suffixes_are_in_order():
    text = random.Random(7).randbytes(500) + b"aaaabaaaab" * 20 + b"\xff\x00\x00"
    order = repeats.suffix_array(text, 300)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_odd_rows(spark):
    schema = "doc_id bigint, text string"
    assert repeats.remove_repeats(spark.createDataFrame([], schema)).count() == 0
    long = "".join(map(str, range(200)))
    rows = [(1, long), (1, long), (None, long), (None, None), (2, long)]
    found = sorted((str(r.row.doc_id), r.n_removed, r.n_spans) for r in repeats.remove_repeats(
        spark.createDataFrame(rows, schema)).collect())
    assert found == [("1", 0, 0), ("1", 0, 0), ("2", 490, 1), ("None", 0, 0), ("None", 0, 0)]


def test_many_texts_that_arrive_together_are_searched_a_few_at_a_time():
    rng = np.random.default_rng(4)
    texts = [rng.integers(97, 123, repeats.UNIT // 4, np.uint8).tobytes() for _ in range(12)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(12)), pa.array([*texts[:6], None, *texts[7:]], pa.binary())], ["id", "text"])
    found = [set(out["id"].to_pylist()) for out in repeats._find_segments(100)(iter([batch, batch.slice(0, 0)]))]
    assert max(map(len, found)) <= 4
    assert sorted(i for ids in found for i in ids) == [i for i in range(12) if i != 6]


def test_suffix_arrays_stay_small(monkeypatch):
    sizes, found = [], repeats.repeated_windows
    monkeypatch.setattr(repeats, "repeated_windows", lambda texts, *rest: sizes.append(sum(map(len, texts))) or found(texts, *rest))
    rng = np.random.default_rng(5)
    texts = [rng.integers(97, 123, 1000, np.uint8).tobytes() for _ in range(500)]
    n = np.arange(1000)
    rows = repeats._batch("key id start windows text", n // 2, n, n * 0, n * 0 + 901, pa.array([texts[i // 2] for i in n], pa.binary()))
    runs = [r for b in repeats._match(100)(iter([rows])) for r in b.to_pylist()]
    assert sorted(r["id"] for r in runs) == list(range(1, 1000, 2)) and {r["windows"] for r in runs} == {901}
    assert max(sizes) < 300_000 and sum(sizes) == 1_000_000
