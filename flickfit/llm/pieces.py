"""SentencePiece encoding through a suffix array of the batch's words.

Merges never cross the space that begins a word, so each different word is
encoded once and remembered.  The new words of a batch are joined into one text whose suffixes are
sorted; a binary search for every piece of the vocabulary gives the range of
suffixes that begin with it, that is, all places where it could stand.  Sorted
by place, these edges are relaxed in the order of the model: in every word the
best-scored edge that joins two neighbouring pieces is taken, until none is
left.  Short words are relaxed together, one edge of each at a time; a long
one, such as a text without spaces, has a queue of its edges.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Characters of words in one suffix array, texts encoded together, and words whose ids are remembered.
UNIT, SLICE, REMEMBERED = 1 << 17, 512, 250_000
#: Words of more characters have a queue of their own.
LONG = 48


class Model:
    """Pieces of a byte-fallback BPE model without text normalisation."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self.known: dict[str, bytes] = {}
        p = SentencePieceProcessor(model_file=path)
        n = p.get_piece_size()
        self.byte = np.array([p.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        plain = [i for i in range(n) if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))]
        texts = [p.id_to_piece(i) for i in plain]
        self.longest = max(map(len, texts))
        self.score = np.full(n, -np.inf)
        self.score[plain] = [p.get_score(i) for i in plain]
        self.spelling = [b"" if p.is_control(i) else " ⁇ ".encode() if p.is_unknown(i)
                         else p.id_to_piece(i).replace(SPACE, " ").encode() for i in range(n)]
        for value, i in enumerate(self.byte.tolist()):
            self.spelling[i] = bytes([value])
        order = sorted(range(len(plain)), key=texts.__getitem__)
        self.ids = np.array(plain)[order]
        self.texts = [texts[k] for k in order]
        self.lengths = np.array([len(t) for t in self.texts])
        kind = f"<U{self.longest}"
        self.low = np.array(self.texts, kind)
        self.high = np.array([t + "\U0010ffff" * (self.longest - len(t)) for t in self.texts], kind)

    def edges(self, text: str) -> np.ndarray:
        """Piece that covers ``length`` characters from each place, or -1, as
        a table (place, length)."""
        chars = np.array([text + "\0" * self.longest]).view(np.uint32)
        windows = np.lib.stride_tricks.sliding_window_view(chars, self.longest)[:len(text)]
        suffixes = np.ascontiguousarray(windows).view(f"<U{self.longest}").ravel()
        order = np.argsort(suffixes, kind="stable")
        ranked = suffixes[order]
        first, last = np.searchsorted(ranked, self.low), np.searchsorted(ranked, self.high, "right")
        size = last - first
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        table = np.full((len(text), self.longest + 1), -1, np.int64)
        table[order[np.repeat(first, size) + within], np.repeat(self.lengths, size)] = np.repeat(self.ids, size)
        return table

    def relax(self, table: np.ndarray) -> np.ndarray:
        """Length of the piece that begins at each place of a word, 0 if none
        does, from the word's rows of the edge table."""
        n = len(table)
        size, before, queue = [1] * n, list(range(-1, n - 1)), []

        def offer(i: int) -> None:
            j = i + size[i]
            if j < n and (length := size[i] + size[j]) <= self.longest and (piece := table[i, length]) >= 0:
                heappush(queue, (-self.score[piece], i, length))

        for i in range(n):
            offer(i)
        while queue:
            _, i, length = heappop(queue)
            j = i + size[i]
            if not size[i] or j >= n or size[i] + size[j] != length:
                continue  # one of the two has been joined since
            size[i], size[j] = length, 0
            if i + length < n:
                before[i + length] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return np.array(size)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and how many each word has."""
        text, sizes = "\n".join(words) + "\n", np.array([len(w) for w in words])
        table = self.edges(text)
        owner = np.repeat(np.arange(len(words)), sizes)
        start = np.arange(len(owner)) + owner  # one line feed after each word before
        end = start + 1
        first, stays = np.cumsum(sizes) - sizes, np.ones(len(start), bool)
        for k in np.flatnonzero(sizes > LONG):
            part = slice(first[k], first[k] + sizes[k])
            length = self.relax(table[start[part]])
            end[part], stays[part] = start[part] + length, length > 0
        start, end, owner = start[stays], end[stays], owner[stays]
        score = np.r_[self.score, -np.inf]
        active = np.ones(len(start), bool)
        while True:
            # the merge of each piece with the next one of its word
            alive = np.flatnonzero(active[:-1] & (owner[1:] == owner[:-1])) if len(start) > 1 else np.zeros(0, int)
            length = end[alive + 1] - start[alive]
            fits = length <= self.longest
            alive, length = alive[fits], length[fits]
            gain = score[table[start[alive], length]]
            alive, gain = alive[gain > -np.inf], gain[gain > -np.inf]
            if not len(alive):
                break
            edge = np.flatnonzero(np.r_[True, np.diff(owner[alive]) != 0])
            best = np.maximum.reduceat(gain, edge)
            top = np.flatnonzero(gain == np.repeat(best, np.diff(np.r_[edge, len(alive)])))
            top = top[np.r_[True, np.diff(owner[alive[top]]) != 0]]
            merged = alive[top]
            end[merged] = end[merged + 1]
            keep = np.ones(len(start), bool)
            keep[merged + 1] = False
            changed = np.zeros(len(words), bool)
            changed[owner[merged]] = True
            start, end, owner = start[keep], end[keep], owner[keep]
            active = changed[owner]
        ids = table[start, end - start]
        count = np.ones(len(ids), np.int64)
        missing = np.flatnonzero(ids < 0)  # characters without a piece become their bytes
        if len(missing):
            spelled = [self.byte[list(text[start[i]].encode())] for i in missing]
            count[missing] = [len(s) for s in spelled]
            out = np.repeat(ids, count)
            out[np.repeat(ids < 0, count)] = np.concatenate(spelled)
            ids = out
        return ids, np.bincount(owner, count, len(words)).astype(np.int64)


    def decode(self, ids: Iterable[int]) -> str:
        """The text of piece ids, without the space put before it; bytes that
        form no character read as U+FFFD."""
        return b"".join(map(self.spelling.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")

    def learn(self, words: set[str]) -> None:
        """Encode the words that are not in ``known`` yet, part by part."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        part, length = [], 0
        for word in [*(words - self.known.keys()), None]:
            if part and (word is None or length > UNIT):
                ids, sizes = self.encode_words(part)
                data, ends = ids.astype(np.int32).tobytes(), (4 * np.cumsum(sizes)).tolist()
                self.known.update(zip(part, (data[a:b] for a, b in zip([0, *ends], ends))))
                part, length = [], 0
            if word is not None:
                part.append(word)
                length += len(word)


@lru_cache(1)
def model(path: str) -> Model:
    """The model of this worker process."""
    return Model(path)


def split_words(text: str) -> list[str]:
    """The text with a mark before it and for each space, cut before each run
    of marks that follows another character: merges do not cross such places."""
    return WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []


def encode(docs: DataFrame, path: str, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Piece ids of every text: ``row`` (a struct of the columns ``keep``, by
    default all others), ids and round_trip, whether the ids decode to the text
    (a null text to an empty one; the space mark reads as a space).  Null and
    empty texts have no ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = model(path)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                texts = [t or "" for t in batch.column(1).slice(at, SLICE).to_pylist()]
                words = [split_words(t) for t in texts]
                pieces.learn({w for t in words for w in t})
                found = [b"".join(map(pieces.known.__getitem__, t)) for t in words]
                same = [pieces.decode(array("i", f)) == t.replace(SPACE, " ") for f, t in zip(found, texts)]
                ends = np.cumsum([0, *(len(f) // 4 for f in found)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, SLICE), pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32))), pa.array(same, pa.bool_())],
                    ["row", "ids", "round_trip"])

    rows = docs.select(F.struct(*[docs[c] for c in keep or docs.columns if c != text_col]).alias("row"),
                       docs[text_col].alias("text"))
    return rows.mapInArrow(run, T.StructType([rows.schema["row"], T.StructField("ids", T.ArrayType(T.IntegerType())),
                                              T.StructField("round_trip", T.BooleanType())]))


def decode(encoded: DataFrame, path: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add the text that the piece ids stand for; null ids give a null text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = model(path).decode
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                texts = [None if ids is None else text(ids) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["row", "text"])

    rows = encoded.select(F.struct("*").alias("row"), F.col(ids_col).alias("ids"))
    out = rows.mapInArrow(run, T.StructType([rows.schema["row"], T.StructField("text", T.StringType())]))
    return out.select(*[F.col("row")[c].alias(c) for c in encoded.columns if c != text_col], F.col("text").alias(text_col))
