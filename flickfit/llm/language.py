"""Language identification that allows for several languages in one text.

Each language has a profile of byte trigrams.  A text is a mixture of
languages, one for each word; expectation-maximisation finds the shares.
Languages then leave the mixture, least share first, while the likelihood
falls by less than the penalty for one more language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Hashed trigrams of a profile, and bytes of text that are scored at a time.
GRAMS, STEP = 1 << 15, 1 << 20
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


@dataclass
class Profiles:
    """Log probabilities of the trigrams, one row for each language; the last
    column, for places that have no trigram, is zero."""
    languages: list[str]
    weights: np.ndarray


def _blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of lower-cased texts: (text number at each part start, part
    offsets, trigram at each byte).  A part is a text, or a step of a long one."""
    texts = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    length = np.diff(offsets)
    number = np.repeat(np.arange(len(length)), -(-length // STEP))
    within = np.arange(len(number)) - np.searchsorted(number, number)
    start = offsets[number] + within * STEP
    end = np.minimum(start + STEP, offsets[number + 1])
    at = 0
    while at < len(number):
        to = max(at + 1, int(np.searchsorted(end, start[at] + STEP, "right")))
        part = data[start[at]:end[to - 1]].astype(np.uint32)
        code = np.full(len(part), GRAMS, np.uint32)
        if len(part) > 2:
            gram = part[:-2] | part[1:-1] << np.uint32(8) | part[2:] << np.uint32(16)
            code[:-2] = gram * np.uint32(0x9E3779B1) >> np.uint32(17)
        edge = end[at:to] - start[at]
        code[np.maximum(edge - 1, 0)] = code[np.maximum(edge - 2, 0)] = GRAMS
        yield number[at:to], np.r_[0, edge], np.where(part <= 32, code | np.uint32(1 << 31), code)
        at = to


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Profiles:
    """Profiles of every language in ``lang_col``, from all rows that name one.

    The driver receives one count for each language and hashed trigram, so
    at most 32,768 a language, whatever the size of ``docs``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            for name in set(names):
                counts = total.setdefault(name, np.zeros(GRAMS + 1, np.int64))
                for _, _, code in _blocks(batch.column(1).filter(pa.array(names == name))):
                    counts += np.bincount(code & np.uint32((1 << 31) - 1), minlength=GRAMS + 1)
        for name, counts in total.items():
            seen = np.flatnonzero(counts[:GRAMS])
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(counts[seen])],
                ["lang", "gram", "n"])

    rows = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    found = (rows.mapInArrow(count, "lang string, gram int, n bigint")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(found["lang"].to_pylist()))
    counts = np.full((len(languages), GRAMS + 1), 0.5)
    row = np.searchsorted(np.array(languages, object), np.array(found["lang"].to_pylist(), object)) if languages else []
    counts[row, found["gram"].to_numpy()] += found["n"].to_numpy()
    weights = np.log(counts / counts[:, :GRAMS].sum(axis=1, keepdims=True))
    weights[:, GRAMS] = 0
    return Profiles(languages, weights.astype(np.float32))


def _mix(likely: np.ndarray, starts: np.ndarray, shares: np.ndarray, steps: int):
    """Run ``steps`` of expectation-maximisation; returns shares and log
    likelihoods of the texts whose words begin at ``starts``."""
    words = np.diff(np.r_[starts, likely.shape[1]])
    for _ in range(steps):
        joint = np.repeat(shares, words, axis=1) * likely
        whole = joint.sum(axis=0)
        shares = np.add.reduceat(joint / whole, starts, axis=1) / words
    whole = (np.repeat(shares, words, axis=1) * likely).sum(axis=0)
    return shares, np.add.reduceat(np.log(whole), starts)


def mixture(scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Language shares of each text.  ``scores`` has the log likelihood of
    every word in every language, ``starts`` each text's first word."""
    likely = np.exp(np.maximum(scores - scores.max(axis=0), -60)).astype(np.float64)
    words = np.diff(np.r_[starts, scores.shape[1]])
    shares = np.full((len(scores), len(starts)), 1 / len(scores))
    shares, _ = _mix(likely, starts, shares, 6)
    shares[(shares < 0.02) & (shares < shares.max(axis=0))] = 0
    shares /= shares.sum(axis=0)
    todo = np.flatnonzero((shares > 0).sum(axis=0) > 1)
    while len(todo):
        take = np.repeat(np.isin(np.arange(len(starts)), todo), words)
        part, first = likely[:, take], np.cumsum(np.r_[0, words[todo]])[:-1]
        full, before = _mix(part, first, shares[:, todo], 6)
        fewer = full.copy()
        fewer[np.where(full > 0, full, 2).argmin(axis=0), np.arange(len(todo))] = 0
        fewer, after = _mix(part, first, fewer / fewer.sum(axis=0), 6)
        drop = after >= before - 2 - np.log(words[todo])
        shares[:, todo] = np.where(drop, fewer, full)
        todo = todo[drop & ((fewer > 0).sum(axis=0) > 1)]
    return shares


def identify(docs: DataFrame, profiles: Profiles, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Name the main language of each text.

    Returns ``row`` (a struct of the columns ``keep``, by default all),
    lang_pred, score (that language's share, 0 to 1) and languages (all that
    the text is found to hold, largest share first).  A text that is null or
    has no letter is ``und`` with score 0, and so is any text when no
    language was learned.  Equal shares go to the first name in order.
    """
    names = np.array([*profiles.languages, UNKNOWN], object)
    weights = profiles.weights

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = np.zeros((len(names), batch.num_rows))
            weight = np.zeros(batch.num_rows)
            for number, edges, code in _blocks(batch.column(1)) if len(weights) else ():
                word = np.unique(np.r_[np.flatnonzero(code >> np.uint32(31)), edges[:-1]])
                code &= np.uint32((1 << 31) - 1)
                scores = np.stack([np.add.reduceat(w[code], word) for w in weights])
                words = np.diff(np.r_[np.searchsorted(word, edges[:-1]), len(word)])
                found = mixture(scores, np.searchsorted(word, edges[:-1]))
                np.add.at(shares.T, number, np.vstack([found, np.zeros(len(number))]).T * words[:, None])
                np.add.at(weight, number, words)
            known = np.array([bool(t and LETTER.search(t)) for t in batch.column(1).to_pylist()], bool) & (weight > 0)
            shares /= np.maximum(weight, 1)
            best = np.where(known, shares.argmax(axis=0), len(names) - 1)
            order = np.argsort(-shares, axis=0, kind="stable")
            every = [[names[k] for k in order[:, i] if shares[k, i] > 0] if known[i] else [] for i in range(len(known))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()),
                 pa.array(np.where(known, np.minimum(1, shares.max(axis=0, initial=0)), 0.0)),
                 pa.array(every, pa.list_(pa.string()))], ["row", "lang_pred", "score", "languages"])

    rows = docs.select(F.struct(*[docs[c] for c in keep or docs.columns]).alias("row"), docs[text_col].alias("text"))
    schema = T.StructType([rows.schema["row"], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()),
                           T.StructField("languages", T.ArrayType(T.StringType()))])
    return rows.mapInArrow(predict, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """True for the third of all rows that no profile learns from; rows
    without an id belong to it."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(True))
