"""Counts against a plain recount, and limits that follow each group."""

import math
import random
import re

from flickfit.llm import quality


def recount(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines),
            len(lines) - len(set(lines)), len(inside))


def test_counts(spark):
    rng = random.Random(9)
    tokens = ["a", "b", "ab", "été", "|", "x#", "\U0001f600", "c", "\xa0"]
    texts = [None, "", " \n\t", "a", "a b", "a b a b a b", "\n\na\n a\na\n", "a\x0bb\x0cc a b c"]
    texts += ["".join(rng.choice(tokens[:rng.randrange(2, 9)]) + rng.choice([" ", " ", "\n", "  "])
                      for _ in range(rng.randrange(200))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "n_words int, body string")
    found = quality.measure(docs.withColumnRenamed("n_words", "id"), "body", ["id"]).collect()
    assert {r.id: tuple(r)[1:] for r in found} == {i: recount(t) for i, t in enumerate(texts)}


def test_limits_follow_the_group(spark):
    rng = random.Random(10)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    plain = lambda: " ".join(word() for _ in range(80))
    table = lambda: " || ".join(word() for _ in range(80))
    rows = [(i, plain(), "en", "web", 0) for i in range(40)] + [(100 + i, table(), "en", "tables", 0) for i in range(40)]
    rows += [(200, table(), "en", "web", 0), (201, "short", "en", "web", 0), (202, None, None, None, 0),
             (203, "again and again " * 40, "en", "web", 0), (204, plain(), None, "web", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, kept int")
    found = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert {i for i, r in found.items() if not r.kept} == {200, 201, 202, 203}
    assert {i for i, r in found.items() if r.base_failed} == {201, 202, 203}
    assert quality.judge(docs.limit(0)).count() == 0


def plain_limits(rows, spread, enough):
    """kept by id, from rows (id, text, lang, source), with exact quantiles."""
    shares, out = {}, {}
    for i, text, lang, source in rows:
        n_words, chars, symbols, lines, dup, repeat = recount(text)
        out[i] = n_words >= 50 and 100 * repeat <= 50 * n_words
        if out[i]:
            shares[i] = (lang, source), (symbols / chars, dup / lines, repeat / n_words)
    def rank(values, q):
        return sorted(values)[max(0, math.ceil(q * len(values)) - 1)]
    for i, (group, own) in shares.items():
        for k in (2, 1, 0):
            peers = [s for g, s in shares.values() if g[:k] == group[:k]]
            if len(peers) >= enough or not k:
                break
        for at, usual in enumerate((0.75, 0.99, 0.99)):
            values = [p[at] for p in peers]
            middle = rank(values, 0.5)
            out[i] &= own[at] <= middle + spread * (rank(values, usual) - middle)
    return out


def test_limits_equal_exact_quantiles(spark):
    rng = random.Random(15)
    def text(symbols, lines):
        words = ["".join(rng.choice("abcdefgh") for _ in range(6)) + "#" * (rng.random() < symbols) for _ in range(120)]
        return "\n".join(" ".join(words[k:k + 6]) for k in range(0, 120, 6)) + "\nsame line" * rng.choice([0, 0, lines])
    groups = [("en", "web", 0.02, 1), ("en", "code", 0.6, 9), ("de", "web", 0.0, 2), ("de", None, 0.3, 0), (None, "x", 0.1, 1)]
    rows = []
    for lang, source, symbols, lines in groups:
        for k in range(40 if source == "web" or lang == "en" else 7):
            poor = k % 13 == 5
            rows.append((len(rows), text(0.9 if poor and symbols < 0.5 else symbols, lines), lang, source))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    want = plain_limits(rows, 4.0, 20)
    found = {r.doc_id: r.kept for r in quality.judge(docs, enough=20).collect()}
    assert found == want and 5 < sum(not x for x in want.values()) < 60
    # no single cut-off would do: texts that stay in one source have more symbols than some that go in another
    share = {i: t.count("#") for i, t, _, _ in rows}
    assert max(share[i] for i in want if want[i]) > min(share[i] for i in want if not want[i])
