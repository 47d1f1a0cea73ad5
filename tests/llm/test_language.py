"""Language shares on texts with known languages."""

import os
import random

import numpy as np

from flickfit.llm import language

WORDS = {"en": "the of and that with from which this have when there would".split(),
         "de": "der die und das nicht mit eine auch werden über schön wenn".split(),
         "fr": "le la les des une qui dans pour être était français où".split()}


def text(rng, *languages, n=60):
    return " ".join(rng.choice(WORDS[rng.choice(languages)]) for _ in range(n))


def test_names_main_and_mixed_languages(spark):
    rng = random.Random(1)
    known = [(text(rng, lang), lang) for lang in WORDS for _ in range(20)] + [(None, "en"), ("x", None)]
    profiles = language.learn(spark.createDataFrame(known, "text string, lang string"))
    assert profiles.languages == ["de", "en", "fr"]
    rows = [(text(rng, lang), (lang,)) for lang in WORDS for _ in range(5)]
    rows += [(text(rng, "en", "fr", n=400), ("en", "fr")), (text(rng, "de", n=9000), ("de",))]
    odd = [(None, ()), ("", ()), (" \n ", ()), ("12 - 34 !", ())]
    docs = spark.createDataFrame([(i, t, 1) for i, (t, _) in enumerate(rows + odd)], "id int, text string, score int")
    found = {r.row.id: r for r in language.identify(docs, profiles).collect()}
    for i, (_, expected) in enumerate(rows):
        assert sorted(found[i].languages) == list(expected)
        assert found[i].lang_pred == found[i].languages[0] and 0.4 < found[i].score <= 1
    for i in range(len(rows), len(rows) + len(odd)):
        assert (found[i].lang_pred, found[i].score, found[i].languages) == ("und", 0.0, [])


def test_long_texts_are_scored_step_by_step(monkeypatch, spark):
    rng = random.Random(2)
    profiles = language.learn(spark.createDataFrame(
        [(text(rng, lang, n=900), lang) for lang in WORDS], "text string, lang string"))
    import pyarrow as pa
    texts = pa.array([text(rng, "fr", n=300), "", None, text(rng, "en", n=5)])
    monkeypatch.setattr(language, "STEP", 64)
    covered = np.zeros(4, int)
    for number, edges, code in language._blocks(texts):
        np.add.at(covered, number, np.diff(edges))
        assert len(code) == edges[-1]
    assert covered.tolist() == [len((t or "").encode()) for t in texts.to_pylist()]
    assert profiles.weights.shape == (3, language.GRAMS + 1)


def test_nothing_learned_and_empty_table(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    profiles = language.learn(empty)
    assert profiles.languages == []
    assert language.identify(empty, profiles).count() == 0
    row = language.identify(spark.createDataFrame([("words", "en")], "text string, lang string"), profiles).first()
    assert (row.lang_pred, row.score) == ("und", 0.0)


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    docs = docs.withColumn("held_out", language.held_out())
    found = language.identify(docs.where("held_out"), language.learn(docs.where("not held_out")))
    rows = found.where("row.lang is not null and lang_pred <> 'und'").selectExpr("row.lang = lang_pred as right").collect()
    assert len(rows) > 250 and np.mean([r.right for r in rows]) > 0.97
