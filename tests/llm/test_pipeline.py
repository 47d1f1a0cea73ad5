"""The stages on a small corpus.  The personal data in it is made up for the test."""

import random

import pyarrow as pa

import corpus_pipeline
from flickfit.llm import repeats


def corpus(spark, tmp_path):
    rng = random.Random(8)
    text = lambda n: " ".join(rng.choice("the of and with this river mountain house green".split()) + str(rng.randrange(90))
                              for _ in range(n))
    shared = text(60)
    rows = [(i, text(150)) for i in range(30)]
    rows += [(40, rows[3][1]), (41, rows[4][1] + " end"), (42, text(90) + " " + shared), (43, shared + " " + text(90)),
             (44, None), (45, ""), (46, "12 34"), (47, text(80) + " mail jo.doe@mail.example.com " + text(20)), (47, text(9))]
    docs = spark.createDataFrame([(i, t, None if i == 5 else "en", "s", len(t or ""), 7, 8, 9) for i, t in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars int, id int, _row int, _id int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    return docs


def test_each_stage_takes_effect(spark, tmp_path):
    docs = corpus(spark, tmp_path)
    seen = []
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = stage(spark, docs, str(tmp_path))
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        if name != "packing":
            assert docs.schema.names == before.schema.names
            seen.append({r.doc_id: r for r in docs.collect()})
            assert all(r.n_chars == len(r.text) and (r.id, r._row, r._id) == (7, 8, 9) for r in seen[-1].values())
    everyone = set(range(30)) | {40, 41, 42, 43, 47}
    assert set(seen[0]) == everyone and seen[0][5].lang == "en"
    assert set(seen[1]) == everyone - {40, 41} == set(seen[2]) == set(seen[3])
    assert len(seen[2][43].text) < len(seen[1][43].text) - 200 and seen[2][42].text == seen[1][42].text
    assert "@mail" not in "".join(r.text for r in seen[3].values())
    assert {r.doc_id for r in docs.collect()} == set(seen[3])


def test_run_and_empty_corpus(spark, tmp_path):
    docs = corpus(spark, tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() >= 33
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0


def test_near_duplicates_are_told_apart_by_id_and_text(spark):
    rng = random.Random(12)
    a, b, c, d = (" ".join(f"word{rng.randrange(10 ** 6)}" for _ in range(150)) for _ in range(4))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, d), (3, d), (None, c), (None, "lone " + b[::-1]), (None, "lone " + b[::-1])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars int")
    out = [(r.doc_id, r.text) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
    assert sorted(out, key=str) == sorted([(1, a), (2, b), (3, c), (3, d), (None, "lone " + b[::-1])], key=str)


def test_texts_that_share_an_id_lose_only_their_own_repeats(spark):
    rng = random.Random(14)
    a, b, c, d = ("".join(rng.choice("abcdefgh ") for _ in range(300)) for _ in range(4))
    rows = [(1, a), (2, a + b), (2, c), (None, d + a), (None, "end" + a)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars int")
    out = [(r.doc_id, r.text) for r in corpus_pipeline.without_repeats(spark, docs, "").collect()]
    assert sorted(out, key=str) == sorted([(1, a), (2, b), (2, c), (None, d), (None, "end")], key=str)


def test_half_characters_are_dropped(spark):
    text = "é" * 30 + "".join(chr(300 + k) for k in range(200))
    docs = spark.createDataFrame([(1, text, "fr", "s", 0), (2, "\u0129" + text[1:], "fr", "s", 0)],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    out = {r.doc_id: r.text for r in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    assert out == {1: text, 2: ""}  # both first letters end in one byte
    assert repeats.remove_repeats(docs).count() == 2


def test_replacement_characters_of_the_text_stay(spark):
    shared = "".join(chr(300 + k) for k in range(200))
    docs = spark.createDataFrame([(1, shared, "fr", "s", 0), (2, "a\ufffdb" + shared + "c\ufffd", "fr", "s", 0)],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    out = {r.doc_id: r.text for r in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    assert out == {1: shared, 2: "a\ufffdbc\ufffd"}


def test_python_gets_a_few_megabytes_of_text_at_once(spark, tmp_path):
    texts = spark.range(0, 3000, numPartitions=1).selectExpr("id", "repeat(chr(97 + id % 26), 10000) text")
    sizes = lambda batches: (pa.RecordBatch.from_pydict({"n": [b.nbytes]}) for b in batches)
    stage = corpus_pipeline.in_small_batches(lambda spark, docs, folder: docs.mapInArrow(sizes, "n bigint"))
    assert max(r.n for r in stage(spark, texts, str(tmp_path)).collect()) < 2 * corpus_pipeline.BATCH_BYTES
