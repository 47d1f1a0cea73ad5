"""Packing: tokens as the tokenizer gives them, gapless and tight sequences."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from flickfit.llm import packing


@pytest.fixture(scope="module")
def path():
    return packing.tokenizer_file()


def test_chunks_encode_like_whole_texts(path):
    encoder = packing.Encoder(path)
    rng = random.Random(3)
    parts = ["a", "it's", " ", "  ", "\n", " \n", "\t", " ", "word,", "été", "12.5", "\U0001f600", "<|endoftext|>", "\x00"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert encoder.encode(text) == encoder.whole(text), repr(text)


def test_every_token_is_placed_once(spark, path):
    rng = random.Random(4)
    texts = ["", None, "x", "tie", "tie"] + [" ".join(f"w{rng.randrange(999)}" for _ in range(rng.randrange(400)))
                                            for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, length int")
    rows = packing.pack_documents(docs, path, capacity=64).collect()
    tokenizer, sequences = Tokenizer.from_file(path), {}
    pieces = {(r.doc_id, r.piece): r for r in rows}
    assert len(pieces) == len(rows)
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        mine = [pieces[i, k] for k in range(-(-len(ids) // 64))]
        assert [r.start for r in mine] == np.cumsum([0, *(r.length for r in mine)]).tolist()[:-1]
        assert sum(r.length for r in mine) == len(ids) and all(r.length == 64 for r in mine[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in mine)
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) == -(-sum(r.length for r in rows) // 64)


def test_local_search_empties_a_bin():
    lengths = np.array([6, 2, 8, 4])  # the four goes in for the two, which then fits beside the eight
    place = np.array([0, 0, 1, 2])
    found = packing._empty_bins(lengths, place, [{0, 1}, {2}, {3}], 10)
    assert np.bincount(found, lengths, 3).tolist() == [10, 10, 0]


def test_local_search_exchanges_short_pairs_of_a_full_bin():
    lengths = np.array([5] * 8 + [2, 2] + [3, 96] * 44)
    place = np.array([0] * 10 + [k for k in range(1, 45) for _ in range(2)])
    bins = [set(np.flatnonzero(place == k).tolist()) for k in range(45)]
    found = packing._empty_bins(lengths, place, bins, 100)
    assert found[8] == found[9] != 0  # only both twos for a three fill a bin
    assert np.bincount(found, lengths).max() == 100


def test_packs_within_capacity_and_near_the_bound():
    rng = np.random.default_rng(5)
    for low, high in ((1, 100), (20, 50), (26, 60), (51, 100), (30, 36)):
        lengths = rng.integers(low, high + 1, 700)
        found = packing.pack(lengths, 100)
        assert np.bincount(found, lengths).max() <= 100
        fewest = max(-(-lengths.sum() // 100), (lengths > 50).sum())
        assert len(set(found.tolist())) <= 1.12 * fewest


def test_empty_table(spark, path):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), path).count() == 0
