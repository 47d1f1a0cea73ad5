"""Pseudonyms keep formats and links.  All personal data here is made up for the test."""

import re

from pyspark.sql import functions as F

from flickfit.llm import private

KEY = "test key"


def luhn(digits):
    total = sum(sum(divmod(int(d) * (2 if k % 2 else 1), 10)) for k, d in enumerate(reversed(digits)))
    return total % 10 == 0


def texts(spark, *rows):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(rows)], "doc_id int, text string, __n string")
    out = private.pseudonymize(docs, KEY, count_col="found").orderBy("doc_id").collect()
    assert all(r["__n"] == "kept" for r in out)
    return [r.text for r in out], [r.found for r in out]


def test_values_keep_their_format_and_stay_linked(spark):
    values = {"4111111111111111": r"\d{16}", "4111 1111 1111 1111": r"\d{4} \d{4} \d{4} \d{4}",
              "+1 (017) 555-7713": r"\+\d \(\d{3}\) \d{3}-\d{4}", "555-123-4567": r"\d{3}-\d{3}-\d{4}",
              "078-05-1120": r"\d{3}-\d\d-\d{4}", "97.51.17.173": r"\d+(\.\d+){3}", "2004-02-29": r"\d{4}-\d\d-\d\d",
              "und.34@mail7.example.com": r"u[0-9a-f]{12}@example\.invalid",
              "04dbebab91ab85687d33eeaaf9ac699e1188f962": r"[0-9a-f]{40}"}
    out, count = texts(spark, *[f'été {v}, then "{v}" and {v}' for v in values], *values)
    for k, (value, shape) in enumerate(values.items()):
        new = out[k + len(values)]
        assert re.fullmatch(shape, new) and new != value
        assert out[k] == f'été {new}, then "{new}" and {new}' and count[k] == 3
        if value.startswith("4111"):
            assert luhn(re.sub(r"\D", "", new))


def test_other_text_stays(spark):
    rows = [None, "", "plain words", "Apache License, Version 2.0.", "4111111111111112", "2023-02-30", "1.2.3.4.5",
            "300.1.1.1", "call 12 or 345", "x" * 50, "a@b", "\n1\n", "CC BY-NC 4.0."]
    out, count = texts(spark, *rows)
    assert out == rows
    assert count == [None] + [0] * (len(rows) - 1)


def test_permutations_are_one_to_one(spark):
    n = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"), "id")
    out = n.select(private.permute_digits(F.col("d"), KEY).alias("p"), private.feistel(
        F.floor(F.col("id") / 25), F.col("id") % 25, F.lit(40), F.lit(25), KEY).alias("q")).collect()
    assert len({r.p for r in out}) == 1000 and all(re.fullmatch(r"\d{3}", r.p) for r in out)
    assert {(r.q.l, r.q.r) for r in out} == {(i, j) for i in range(40) for j in range(25)}


def test_key_changes_pseudonyms_and_long_texts_are_read_whole(spark):
    text = "word " * 200_000 + "97.51.17.173"
    docs = spark.createDataFrame([(text,)], "text string")
    one, two = (private.pseudonymize(docs, k).first().text for k in ("a", "b"))
    assert one[:-20] == two[:-20] == text[:-20] if len(one) == len(two) == len(text) else one[:10**6] == text[:10**6]
    assert len({one, two, text}) == 3
    assert private.pseudonymize(docs.limit(0), KEY).count() == 0
