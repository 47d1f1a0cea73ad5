"""The audit against running the filters one after another in every order."""

import itertools
import random
import re
from collections import Counter

from flickfit.llm import filter_audit


def fails(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}


def plain(docs, labels):
    rows = []
    for i, text, lang in docs:
        failed = fails(text or "")
        failed["E"] = i is not None and any(j is not None and j < i and (t or "") == (text or "") for j, t, _ in docs)
        rows.append((lang or "", {f for f, x in failed.items() if x}, *labels.get(i, (None, None))))
    found = {}
    for part in {r[0] for r in rows}:
        own, shapley = [r for r in rows if r[0] == part], Counter()
        for order in map("".join, itertools.permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                found[part, order, step] = [
                    len(left), len(gone), sum(f in r[1] for r in own) - len(gone), sum(r[1] == {f} for r in own),
                    sum(r[2] == 1 for r in gone), sum(r[3] == 1 for r in gone)]
                shapley[f] += len(gone)
        for (p, order, step), row in found.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in found.items()}


def test_equals_plain_version(spark):
    rng = random.Random(11)
    words = ["tree", "River", "été", "#tag", "stone", "\xa0", "WALL", "50%"] + [f"w{k}" for k in range(300)]
    texts = [None, "", "a", "tree " * 250, "\x0b\x0c"] + [
        " ".join(rng.choices(words[rng.choice([0, 8]):rng.choice([8, 40, 308]) + 1], k=rng.choice([20, 199, 200, 400]))) for _ in range(40)]
    docs = [(k, rng.choice(texts), rng.choice(["en", "de", "", None])) for k in range(150)]
    docs += [(None, texts[5], "en"), (None, texts[5], "en"), (7, docs[7][1], "en"), docs[8], (900, "only", "xx"), (901, "long " * 200_000, "en")]
    labels = {k: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for k in range(0, 150, 2)}
    table = spark.createDataFrame([(*d, 1, "x", 0) for d in docs], "doc_id bigint, text string, lang string, rows int, part string, failed int")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id bigint, quality int, toxic int")
    found = filter_audit.audit_filters(table.repartition(4), marks).collect()
    got = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley)
           for r in found}
    assert len(found) == len(got) == 600 * 4
    assert got == plain(docs, labels)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    marks = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_audit.audit_filters(docs, marks).count() == 0
