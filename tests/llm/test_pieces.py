"""Encoding against the SentencePiece library, and back."""

import os
import random
import time

import numpy as np
from sentencepiece import SentencePieceProcessor

from flickfit.llm import packing, pieces

PATH = lambda: packing.tokenizer_file("piece_bpe_32k.model")


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    rng = random.Random(16)
    parts = ["a", "the", "ing", " ", "  ", " " * 17, "\n", "\t", "été", "12.5", "\U0001f600", "\x00", "<s>", "▁", "zzz", ","]
    texts = [None, "", " ", "  ", "a", " a", "a ", "<unk>"] + ["".join(rng.choice(parts) for _ in range(rng.randrange(30)))
                                                            for _ in range(800)]
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    texts += [r.text for r in docs.select("text").collect()]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    encoded = pieces.encode(table, PATH(), keep=["doc_id"])
    assert encoded.where("not round_trip").count() == 0
    encoded = encoded.select("row.doc_id", "ids")
    library = SentencePieceProcessor(model_file=PATH())
    wrong = [(texts[r.doc_id], r.text, r.ids) for r in pieces.decode(encoded, PATH()).collect()
             if r.ids != library.encode(texts[r.doc_id] or "") or r.text != (texts[r.doc_id] or "").replace("▁", " ")]
    assert wrong == []
    assert pieces.encode(table.limit(0), PATH()).count() == 0


def test_long_texts_without_spaces():
    known, model, rng = SentencePieceProcessor(model_file=PATH()), pieces.Model(PATH()), random.Random(17)
    texts = ["".join(rng.choices("etaoinshrdlu", k=200_000)), "ab" * 500 + "a" * 1000, "日本語の文章" * 30 + "x" * 49,
             "".join(rng.choices("abcdeéß.,-漢字", k=3000))]
    began = time.monotonic()
    ids, counts = model.encode_words(["▁" + t for t in texts])
    assert time.monotonic() - began < 60
    assert counts.sum() == len(ids)
    for text, own in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        assert own.tolist() == known.encode(text)
