"""Line removal against a plain version that holds all texts in memory."""

import random
import re
from collections import defaultdict

import pytest

from flickfit.llm import boilerplate

BLANK = " \t\n\x0b\x0c\r"
LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, min_chars, min_documents):
    key = lambda line: line.strip(BLANK).translate(LETTERS)
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    common = {k: max(v) for k, v in holders.items() if len(v) >= min_documents}
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or common.get(key(x), i) == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def odd_rows():
    rng = random.Random(4)
    stock = ["Cookies help us.", " cookies HELP us.\t", "ÄRGER", "ärger", "ab", "", "\r", "a longer line of text", "\x0b x \x0c",
             "\xa0cookies help us.", "𝒳𝒴𝒵 one"]
    rows = [(k, "\n".join(rng.choices(stock, k=rng.randrange(7)))) for k in range(60)]
    long = "\n".join(f"line {k % 700} of a long text" for k in range(30_000))
    return rows + [(60, None), (61, ""), (None, "Cookies help us.\nabc"), (62, long), (63, long), (-1, long),
                   (5, "other text, same id\nÄRGER"), (6, rows[6][1]), (6, rows[6][1])]


@pytest.mark.parametrize("min_chars,min_documents", [(4, 3), (0, 2), (20, 3)])
def test_equals_plain_version(spark, min_chars, min_documents):
    rows = odd_rows()
    docs = spark.createDataFrame([(t, i, "x", 1, 2) for i, t in rows], "text string, doc_id bigint, kept string, id int, places int")
    found = boilerplate.drop_shared_lines(docs.repartition(5), min_chars=min_chars, min_documents=min_documents)
    got = [(r.row.doc_id, r.n_lines, r.n_dropped, r.kept) for r in found.collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(got, key=order) == sorted(plain(rows, min_chars, min_documents), key=order)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert boilerplate.drop_shared_lines(docs).count() == 0


def test_key_of_a_line(spark):
    lines = ["  A Ä\xa0\r", "", "\t\x0b", "x"]
    found = spark.createDataFrame([(x,) for x in lines], "line string").select(boilerplate.line_key("line")).collect()
    assert [r[0] for r in found] == [re.sub(r"\A[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\Z", "", x).translate(LETTERS) for x in lines]
