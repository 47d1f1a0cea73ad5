"""Packing of tokenized documents into training sequences of fixed length.

Documents are packed group by group, each group large enough for its loss at
the end not to matter.  A best-fit pass gives a first packing; a local search
then empties the least filled sequences by moving or exchanging documents
with others that have room, each step raising the sum of squared fills.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain, combinations_with_replacement
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flickfit.plans.workspace import Workspace

#: Pieces packed together, and chunks of text whose ids are remembered.
GROUP, REMEMBERED = 20_000, 500_000


#: How a byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Token ids of texts as little-endian unsigned 32-bit values.

    ``path`` is a byte-level tokenizer; beside it lies its list of merge ranks
    (``.tiktoken``), with which single chunks encode several times faster.
    The vocabulary splits texts before a space that other characters follow,
    so the chunks between such spaces are encoded once and remembered.  Texts
    with other spaces or with the names of special tokens go to the tokenizer
    as a whole.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        other = re.compile("|".join([r"\A(?:\s|\Z)", *special]))
        with open(os.path.splitext(path)[0] + ".tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        merge = tiktoken.Encoding("chunks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

        class Chunks(dict):
            def __missing__(self, chunk: str) -> bytes:
                if other.search(chunk):
                    raise KeyError(chunk)
                if len(self) >= REMEMBERED:
                    self.clear()
                ids = self[chunk] = array("I", merge(" " + chunk)).tobytes()
                return ids

        self.chunks = Chunks()

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        try:
            return self.whole(first) + b"".join(map(self.chunks.__getitem__, rest))
        except KeyError:
            return self.whole(text)


@lru_cache(1)
def encoder(path: str) -> Encoder:
    """The encoder of this worker process."""
    return Encoder(path)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize each text, add ``end_id`` and cut what exceeds ``capacity``.

    Returns (id, piece, start, length, ids_crc32).  All pieces but the first
    of a document are full.  A null text counts as empty.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = (encode(text) if text else b"") + end
                n = len(ids) // 4
                edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [(doc, k, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            kinds = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [()] * 5, kinds)],
                ["id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        cut, "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Number of the bin of each length, in as few bins as the search finds."""
    lengths = np.asarray(lengths, np.int64)
    place = np.full(len(lengths), -1)
    bins: list[set[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has r tokens of room
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, len(bins)
            bins.append(set())
        bins[target].add(item)
        place[item] = target
        by_room[room - size].append(target)
        rooms |= 1 << (room - size)
    return _empty_bins(lengths, place, bins, capacity)


def _empty_bins(lengths: np.ndarray, place: np.ndarray, bins: list[set[int]], capacity: int) -> np.ndarray:
    """Local search: empty the least filled bins into the room of others."""
    fill = np.bincount(place, lengths, len(bins)).astype(np.int64)
    fewest = -(-int(lengths.sum()) // capacity)
    count = len(bins)

    def shift(items, target):
        for i in items:
            bins[place[i]].discard(i)
            fill[place[i]] -= lengths[i]
            place[i] = target
            bins[target].add(i)
            fill[target] += lengths[i]

    def pairs(own, source):
        """One pair of ``own`` for each sum that an exchange with a loose item can take."""
        least = size + np.maximum(0, fill[source] - fill[place[loose]])
        open_ = least < size + room
        taken = np.cumsum(np.bincount(least[open_] + 1, minlength=2 * capacity + 2)
                          - np.bincount((size + room)[open_] + 1, minlength=2 * capacity + 2)) > 0
        alike: dict[int, list[int]] = {}
        for i in own:
            alike.setdefault(int(lengths[i]), []).append(i)
        found = {}
        for a, b in combinations_with_replacement(alike, 2):
            if taken[a + b] and (a != b or len(alike[a]) > 1):
                found.setdefault(a + b, (alike[a][0], alike[b][-1]))
        yield from found.values()

    while count > fewest:
        before = count
        for source in np.argsort(fill, kind="stable").tolist():
            if not bins[source] or fill[source] == capacity or count == fewest:
                continue
            loose = np.flatnonzero((fill[place] < capacity) & (place != source))
            size, room = lengths[loose], (capacity - fill)[place[loose]]
            moved = True
            while moved and bins[source]:
                moved = False
                own = sorted(bins[source], key=lambda i: -lengths[i])
                for items in chain([(i,) for i in own], pairs(own, source)):
                    given = sum(int(lengths[i]) for i in items)
                    whole = np.flatnonzero(room >= given)
                    if len(whole):  # a plain move, where least room stays
                        target = int(place[loose[whole[np.argmin(room[whole])]]])
                        shift(items, target)
                    else:
                        gain = given - size
                        gain[(gain > room) | (gain <= 0) | (fill[place[loose]] + gain <= fill[source])] = 0
                        best = int(np.argmax(gain)) if len(gain) else 0
                        if not len(gain) or not gain[best]:
                            continue
                        target = int(place[loose[best]])
                        shift(items, target)
                        shift([int(loose[best])], source)
                    keep = place[loose] != source
                    loose = loose[keep]
                    size, room = lengths[loose], (capacity - fill)[place[loose]]
                    moved = True
                    break
            count -= not bins[source]
        if count == before:
            break
    return place


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every token of ``docs`` in sequences of up to ``capacity`` tokens.

    Returns the pieces of ``token_pieces`` with their sequence_id and offset.
    Empty and null texts give a piece of one token.  Repeated rows are packed
    each; null ids stay null.
    """
    pieces = Workspace(docs.sparkSession).write(
        token_pieces(docs, tokenizer, id_col, text_col, capacity, end_id), "token_pieces")
    groups = max(1, round(pieces.count() / GROUP))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        lengths = table["length"].to_numpy()
        bins = pack(lengths, capacity)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(lengths[order])
        first = np.r_[True, np.diff(bins[order]) != 0]
        begin = ends - lengths[order]
        offset = begin - np.maximum.accumulate(np.where(first, begin, 0))
        base = TaskContext.get().partitionId() << 32
        table = table.take(order).append_column("sequence_id", pa.array(bins[order] + base, pa.int64()))
        yield from table.append_column("offset", pa.array(offset, pa.int64())).combine_chunks().to_batches(10_000)

    return (pieces.repartition(groups, "id", "piece", "ids_crc32").sortWithinPartitions("id", "piece", "ids_crc32")
            .mapInArrow(place, pieces.schema.simpleString()[7:-1].replace(":", " ") + ", sequence_id bigint, offset bigint")
            .withColumnRenamed("id", id_col))
