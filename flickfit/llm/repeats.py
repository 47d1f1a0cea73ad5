"""Removal of long byte strings that already occurred earlier in a corpus.

Every window of ``length`` bytes is keyed by the least hash of the short
grams within it, so equal windows share a key wherever they stand.  Windows
next to each other mostly share one too and travel as one segment.  Only the
segments of keys with differing texts, and those that may repeat a window of
their own, need their bytes compared: these are joined into one string whose
suffixes are sorted in two stages, and adjacent suffixes with a common prefix
of ``length`` bytes are repeats.  Segments that repeat as a whole are settled
by their first occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flickfit.plans.workspace import Workspace

MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]
#: Bytes that one step of the key search looks at, and of the texts that are worked on together.
STEP, UNIT = 1 << 17, 1 << 20
#: Bytes after which a suffix array takes no further key; sorting needs many times as much memory.
SORTED = 1 << 18
#: Segments of one key that are compared in one place; beyond it each window goes by its own hash.
WIDE = 20_000


def _mix(h: np.ndarray, k: int) -> np.ndarray:
    h = h ^ (h >> np.uint64(31))
    h *= MIX[k]
    return h ^ (h >> np.uint64(29))


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each offset on, zeros following the end."""
    out = np.empty(-(-len(data) // 8) * 8, np.uint64)
    padded = np.zeros(len(out) + 8, np.uint8)
    padded[:len(data)] = data
    for k in range(8):
        out[k::8] = padded[k:k + len(out)].view(np.uint64)
    return out[:len(data)]


def segments(data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of windows with one key in texts that lie one after another.

    Returns arrays (text number, start in the text, windows, key, hash of all
    bytes that the windows cover, whether two of the windows may be equal).
    Equal windows have the gram of their key at the same place, so a segment
    that holds it once has none.
    """
    gram = min(32, length // 3)
    reach = length - gram + 1
    found = []
    for at in range(int(offsets[0]), int(offsets[-1]) - length + 1, STEP):
        part = data[at:min(int(offsets[-1]), at + STEP + length - 1)]
        word, n = _mix(_words(part), 0), len(part) - gram + 1
        h = np.zeros(n, np.uint64)
        for k in (*range(0, gram - 8, 8), gram - 8):
            h += word[k:k + n] * MIX[k // 8]
        h = _mix(h, 1)
        key, width = h, 1
        while width < reach:
            step = min(width, reach - width)
            key = np.minimum(key[:-step], key[step:])
            width += step
        first, last = np.searchsorted(offsets, [at, at + len(key)])
        final, beyond = np.searchsorted(offsets, [at + length, at + len(key) + length - 1])
        cut = np.unique(np.concatenate([[0, len(key)], np.flatnonzero(key[1:] != key[:-1]) + 1,
                                        offsets[first:last] - at, offsets[final:beyond] - at - length + 1]))
        start, size = cut[:-1], np.diff(cut)
        if len(size) and size.max() > reach:  # text with a short period
            pieces = -(-size // reach)
            step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start, size = np.repeat(start, pieces) + step * reach, \
                np.minimum(reach, np.repeat(size, pieces) - step * reach)
        text = np.searchsorted(offsets, start + at, "right") - 1
        whole = start + at + length <= offsets[text + 1]
        start, size, text = start[whole], size[whole], text[whole]
        cover = size.astype(np.uint64)
        for k in range(0, reach + length - 1, gram):
            cover = _mix(cover + h[start + np.minimum(k, size + length - 1 - gram)], k % 4)
        grams = np.sort(h)
        inner = np.isin(key[start], grams[1:][grams[1:] == grams[:-1]])
        for k in np.flatnonzero(inner):
            inner[k] = np.count_nonzero(h[start[k]:start[k] + size[k] + reach - 1] == key[start[k]]) > 1
        found.append((text, start + at - offsets[text], size, key[start], cover, inner))
    return [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 6


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8), offsets


def _batch(names: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names.split())


def _slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about ``UNIT`` bytes of the text in ``column``, one
    row at least, so that what is worked out for a batch stays small however
    many texts arrive together."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        unit = np.cumsum(size, dtype=np.int64) // UNIT
        edge = np.r_[0, np.flatnonzero(np.diff(unit)) + 1, len(size)]
        for start, stop in zip(edge[:-1], edge[1:]):
            yield batch.slice(start, stop - start)


SEGMENT = "key bigint, cover bigint, id bigint, start bigint, windows bigint, again boolean, inner boolean"


def _find_segments(length: int):
    """Segments of each row (id, text).  Those whose bytes occur earlier in
    the same batch are settled here (``again``) and get scattered keys."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, 1):
            text, start, size, key, cover, inner = segments(*_buffers(batch.column(1)), length)
            if not len(text):
                continue
            ids = batch.column(0).to_numpy(zero_copy_only=False)[text]
            order = np.lexsort((start, ids, cover))
            c, i, s = cover[order], ids[order], start[order]
            head = np.maximum.accumulate(np.where(np.r_[True, c[1:] != c[:-1]], np.arange(len(c)), 0))
            again = (i != i[head]) | (s != s[head])
            k = np.where(again, _mix(i.astype(np.uint64) * MIX[0] + s.astype(np.uint64), 1), key[order])
            yield _batch("key cover id start windows again inner", k.view(np.int64), c.view(np.int64), i,
                         s.astype(np.int64), size[order].astype(np.int64), again, inner[order])

    return find


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by (key, cover, id, start) in; out come the segments that
    repeat an earlier one as a whole (null key), and the first of each text
    where a key has several texts or the text may repeat a window of its own."""
    last = first = held = None  # the row before; the first row of its text; a key's first row until a second text comes
    for batch in batches:
        key, cover, ids, start, size, again, inner = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        n = len(key)
        if not n:
            continue
        new_key = np.r_[last is None or key[0] != last[0], key[1:] != key[:-1]]
        new_text = new_key | np.r_[last is None or cover[0] != last[1], cover[1:] != cover[:-1]]
        head = np.maximum.accumulate(np.where(new_text, np.arange(n), -1))
        first_id, first_start = (np.where(head >= 0, c[head], first[k] if first else 0)
                                 for k, c in enumerate((ids, start)))
        repeat = again | ~new_text & ((ids != first_id) | (start != first_start))
        heads = np.flatnonzero(new_text & ~again)
        follows = ~new_key[heads]  # another text of the key stands before
        compared = follows | np.r_[follows[1:], False] | inner[heads]
        out = np.r_[heads[compared], np.flatnonzero(repeat)]
        keys = pa.array(np.r_[key[heads[compared]], np.zeros(repeat.sum(), np.int64)],
                        mask=np.r_[np.zeros(compared.sum(), bool), np.ones(repeat.sum(), bool)])
        yield _batch("key id start windows", keys, ids[out], start[out], size[out])
        if held and len(heads) and follows[0] and not new_key[:heads[0] + 1].any():
            yield _batch("key id start windows", *([x] for x in held))
            held = None
        if new_key.any():
            held = None
            if len(heads) and not compared[-1]:
                j = heads[-1]
                held = tuple(int(c[j]) for c in (key, ids, start, size))
        last, first = (key[-1], cover[-1]), (first_id[-1], first_start[-1])


def _cut(length: int):
    """Bytes of the segments listed with each row (text, id, list).  A window
    of a wide key goes alone under its own hash, once for each batch."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, seen = [], {}
            for text, ids, parts in sorted(zip(*(c.to_pylist() for c in batch.columns)), key=lambda r: r[1]):
                for p in sorted(parts, key=lambda p: p["start"]):
                    key, s, n = p["key"], p["start"], p["windows"]
                    if not p["wide"]:
                        rows.append((key, ids, s, n, text[s:s + n + length - 1]))
                        continue
                    for s in range(s, s + n):
                        piece = text[s:s + length]
                        own = xxhash.xxh64_intdigest(piece) - (1 << 63)
                        if seen.setdefault(piece, (ids, s)) == (ids, s):
                            rows.append((own, ids, s, 1, piece))
                        else:
                            rows.append((own ^ ids, ids, s, 1, None))
            if rows:
                key, ids, start, size, text = zip(*rows)
                yield _batch("key id start windows text", key, ids, start, size, pa.array(text, pa.binary()))

    return cut


def suffix_array(text: bytes, depth: int) -> np.ndarray:
    """Offsets of all suffixes in the order of their first ``depth`` bytes.

    Only suffixes smaller than their successors are sorted directly.  Any
    other suffix is larger than the one after it, so a scan over the buckets
    of first bytes, least first, meets its successor before its own place and
    appends it to its bucket.
    """
    data = np.frombuffer(text, np.uint8)
    n = len(data)
    step = np.r_[data[1:].astype(np.int16) - data[:-1], 1]
    change = np.where(step != 0, np.arange(n), n)
    larger = step[np.minimum.accumulate(change[::-1])[::-1]] < 0
    small = np.array(sorted(np.flatnonzero(~larger).tolist(), key=lambda i: text[i:i + depth]), np.int64)
    direct = np.searchsorted(data[small], np.arange(257))
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    for c in range(256):
        scanned = [small[:0]]
        wave = np.concatenate([small[:0], *buckets[c]])
        while len(wave):
            scanned.append(wave)
            before = wave[wave > 0] - 1
            wave = before[data[before] == c]
        own = np.concatenate([*scanned, small[direct[c]:direct[c + 1]]])
        out.append(own)
        before = own[own > 0] - 1
        before = before[data[before] > c]
        order = np.argsort(data[before], kind="stable")
        edge = np.searchsorted(data[before][order], np.arange(c + 1, 257))
        for d in np.flatnonzero(np.diff(edge)):
            buckets[c + 1 + d].append(before[order[edge[d]:edge[d + 1]]])
    return np.concatenate(out)


def repeated_windows(texts: list[bytes], ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int):
    """Windows equal to an earlier one, as runs (id, start, windows).

    Text k holds the ``sizes[k]`` windows from ``starts[k]`` on of document
    ``ids[k]``.
    """
    joined = b"\xff".join(texts) + b"\xff"
    begin = np.cumsum([0, *(len(t) + 1 for t in texts)])[:-1]
    windows = np.repeat(np.arange(len(texts)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    owner = np.full(len(joined), -1)
    owner[begin[windows[0]] + windows[1]] = windows[0]
    order = suffix_array(joined, length)
    order = order[owner[order] >= 0]
    word = _words(np.frombuffer(joined, np.uint8))
    same = np.arange(len(order) - 1)
    for k in (*range(0, length - 8, 8), length - 8):
        same = same[word[order[same] + k] == word[order[same + 1] + k]]
    group = np.ones(len(order), np.int64)
    group[same + 1] = 0
    group = np.cumsum(group)
    shared = np.unique(np.r_[same, same + 1])
    place, group = order[shared], group[shared]
    document, start = ids[owner[place]], starts[owner[place]] + place - begin[owner[place]]
    by = np.lexsort((start, document, group))
    document, start, group = document[by], start[by], group[by]
    head = np.maximum.accumulate(np.where(np.r_[True, group[1:] != group[:-1]][:len(group)], np.arange(len(group)), 0))
    later = (document != document[head]) | (start != start[head])
    document, start = document[later], start[later]
    by = np.lexsort((start, document))
    document, start = document[by], start[by]
    edge = np.flatnonzero(np.r_[True, (document[1:] != document[:-1]) | (start[1:] > start[:-1] + 1), True][:len(start) + 1])
    edge = edge if len(start) else edge[:0]
    return document[edge[:-1]], start[edge[:-1]], start[edge[1:] - 1] - start[edge[:-1]] + 1


def _match(length: int):
    """Repeated windows among rows (key, id, start, windows, text) sorted by
    key; a row without text is one already."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(rows):
            _, ids, starts, sizes, texts = zip(*rows)
            yield _batch("id start windows", *repeated_windows(
                list(texts), np.array(ids), np.array(starts), np.array(sizes), length))

        held, size = [], 0
        for batch in batches:
            known = batch.filter(batch.column(4).is_null())
            yield _batch("id start windows", *known.columns[1:4])
            for row in zip(*(c.to_pylist() for c in batch.filter(batch.column(4).is_valid()).columns)):
                if size > SORTED and row[0] != held[-1][0]:
                    yield from flush(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[4])
        if held:
            yield from flush(held)

    return match


def _whole(piece: bytes) -> bytes:
    """A piece of UTF-8 text without the parts of characters at its ends."""
    return piece.decode("utf-8", "ignore").encode()


def _keep(length: int, whole_characters: bool):
    """What is left of each row (text, list of runs, ...) and how much went."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, 0):
            rows = []
            for text, runs in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                text, kept, end, spans, removed = text or b"", [], 0, 0, 0
                for start, stop in sorted((r["start"], r["start"] + r["windows"] + length - 1) for r in runs or ()):
                    stop = min(stop, len(text))
                    if start > end or not spans:
                        kept.append(text[end:start])
                        spans += 1
                        end = start
                    removed += max(0, stop - end)
                    end = max(end, stop)
                kept.append(text[end:])
                if whole_characters and spans:
                    kept = map(_whole, kept)
                rows.append((len(text), removed, spans, b"".join(kept)))
            size, removed, spans, kept = zip(*rows) if rows else [()] * 4
            yield _batch(" ".join(["n_bytes n_removed n_spans kept", *batch.schema.names[2:]]),
                         pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                         pa.array(kept, pa.binary()), *batch.columns[2:])

    return keep


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100,
                   whole_characters: bool = False) -> DataFrame:
    """Cut from each text every byte of a ``length``-byte string that also
    starts earlier: in a row with a smaller id, or before it in the same row.

    Texts count as UTF-8 bytes, and strings are judged on the input, not on
    what is left.  Returns n_bytes, n_removed, n_spans (maximal removed runs),
    kept (BINARY, the remaining bytes) and ``row``, a struct of the other
    columns of ``docs``.  A null text counts as empty.  Rows that share an id
    count as one row, so repeated rows do not remove each other.  A row with
    a null id stays whole and removes nothing.  ``length`` is 24 at least.
    With ``whole_characters``, ``kept`` also lacks the bytes of characters of
    which a cut took a part; n_removed does not count these.
    """
    if length < 24:
        raise ValueError("length must be 24 or more")
    work = Workspace(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    known = texts.where("id is not null")
    rows = known.mapInArrow(_find_segments(length), SEGMENT)
    settled = work.write(
        rows.repartition("key").sortWithinPartitions("key", "cover", "id", "start")
        .mapInArrow(_settle, "key bigint, id bigint, start bigint, windows bigint"), "text_segments")
    open_ = settled.where("key is not null")
    wide = open_.groupBy("key").count().where(F.col("count") > WIDE).select("key", F.lit(True).alias("wide"))
    parts = open_.join(wide, "key", "left").groupBy("id").agg(
        F.collect_list(F.struct("key", "start", "windows", F.coalesce("wide", F.lit(False)).alias("wide"))).alias("parts"))
    cut = known.join(parts, "id").select("text", "id", "parts").mapInArrow(
        _cut(length), "key bigint, id bigint, start bigint, windows bigint, text binary")
    matched = cut.repartition("key").sortWithinPartitions("key").mapInArrow(
        _match(length), "id bigint, start bigint, windows bigint")
    runs = settled.where("key is null").drop("key").unionByName(matched).groupBy("id").agg(
        F.collect_list(F.struct("start", "windows")).alias("runs"))
    others = F.struct(*[docs[c] for c in docs.columns if c != text_col]).alias("row")
    whole = docs.select(F.col(text_col).cast("binary").alias("text"), others, F.col(id_col).cast("bigint").alias("id"))
    joined = whole.join(runs, "id", "left").select("text", "runs", "row")
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")]
                          + [T.StructField("kept", T.BinaryType()), joined.schema["row"]])
    return joined.mapInArrow(_keep(length, whole_characters), schema)
