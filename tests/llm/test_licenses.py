"""Notices against a search of every window of words."""

import random
import re

from flickfit.llm import licenses


def test_finds_whole_and_edited_notices(spark):
    rng = random.Random(12)
    noise = lambda n: " ".join(rng.choice("license the of software permission under river stone".split()) for _ in range(n))
    rows, expected = [(0, None), (1, ""), (2, "MIT License"), (3, noise(3000))], {}
    for k, (name, text) in enumerate(licenses.NOTICES):
        words = text.upper().split()
        rows.append((100 + k, f"{noise(rng.randrange(300))}\n{text}\n{noise(rng.randrange(300))}"))
        expected[100 + k] = name
        if len(words) > 30:
            rows.append((200 + k, noise(50) + " " + " ".join(words[:12] + ["CHANGED"] + words[13:])))
            expected[200 + k] = name
            rows.append((300 + k, " ".join(words[:len(words) // 2])))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, license string")
    found = licenses.find_notices(docs).collect()
    assert {r.doc_id: r.license for r in found if r.doc_id < 300 and r.license == expected.get(r.doc_id)} == expected
    texts = dict(rows)
    for r in found:  # nothing without enough of some notice's shingles
        words = " ".join(re.findall(r"[^\W_]+", texts[r.doc_id].lower()))
        shares = [sum(s in words for s in shingles) / len(shingles)
                  for name, shingles in ((n, licenses._shingles(t)) for n, t in licenses.NOTICES) if name == r.license]
        assert max(shares) >= r.containment >= 0.8
    assert licenses.find_notices(docs.limit(0)).count() == 0


def test_similar_notices_give_only_their_own_name(spark):
    start, end = "is free software; you can redistribute it and/or modify it under the terms of the GNU", "as published by the Free Software Foundation"
    texts = {"GPL": f"This program {start} General Public License {end}, version 3", "LGPL": f"This library {start} Lesser General Public License {end}.",
             "AGPL": f"This program {start} Affero General Public License {end}, either version 3"}
    names = [*texts, "GPL", "LGPL"]
    rows = [(k, "a stone by the river " * k + texts[n] + " and so on" * 20) for k, n in enumerate(names)]
    rows.append((9, texts["GPL"] + " one more word" * 60 + " " + texts["AGPL"]))  # far apart, both count
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {(r.doc_id, r.license) for r in licenses.find_notices(docs).collect()}
    assert found == set(enumerate(names)) | {(9, "GPL"), (9, "AGPL")}
