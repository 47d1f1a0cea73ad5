"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds one bit per bit position of the 64-bit shingle hashes,
set where over half the hashes have it set.  Fingerprints within ``radius``
differing bits are linked, and linked documents form groups.

Two fingerprints within the radius agree on all but ``radius`` of any set of
bit segments, so they meet in a bucket of equal segments.  Buckets are
compared in bit-sliced form: bit ``i`` of many fingerprints lies in one row
of words, and carry-save adders count the differing bits of 64 comparisons
at a time, until all of a block exceed the radius.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flickfit.llm.components import connected_components
from flickfit.plans.workspace import Workspace

BITS = 64
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Fingerprints of one bucket that are compared in one place.
BLOCK = 8192
#: Buckets up to this size are compared together, neighbour by neighbour.
SMALL = 32


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """SimHash of a UTF-8 text: A-Z lower-cased, words split at ASCII white
    space, ``shingle`` words joined by a space (all of them if there are
    fewer).  A text without words has fingerprint 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    counts, n = np.zeros(BITS, np.int64), max(1, len(words) - shingle + 1)
    for at in range(0, n, 1 << 16):
        hashes = np.array([digest(join(words[i:i + shingle]), 42)
                           for i in range(at, min(n, at + (1 << 16)))], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 4) -> DataFrame:
    """(id, fingerprint) of every row, the fingerprint as a signed BIGINT."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(compute, "id bigint, fingerprint bigint")


def planes(values: np.ndarray) -> np.ndarray:
    """Bit planes of 64-bit values: bit j of row i is bit i of value j."""
    bits = np.zeros((BITS, -(-len(values) // 64) * 64), np.uint8)
    bits[:, :len(values)] = np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, BITS).T
    return np.packbits(bits, axis=1, bitorder="little").view("<u8")


def within(differing: Iterator[np.ndarray], radius: int, words: int) -> np.ndarray:
    """Mask of the comparisons with at most ``radius`` set bits.

    ``differing`` gives for each bit position the words in which a
    comparison's bit is set where its two values differ.  Vertical counters
    start so that they overflow at ``radius + 1``; two positions at a time
    enter them through a full adder.
    """
    depth = max(1, radius.bit_length())
    start = (1 << depth) - 1 - radius
    counters = [np.full(words, ALL if start >> k & 1 else 0, np.uint64) for k in range(depth)]
    beyond = np.zeros(words, np.uint64)
    for k, (p, q) in enumerate(zip(differing, differing)):
        half = p ^ q
        carry = (p & q) | (half & counters[0])
        counters[0] = counters[0] ^ half
        for c in counters[1:]:
            carry, c[:] = carry & c, carry ^ c
        beyond |= carry
        if k % 4 == 3 and (beyond == ALL).all():
            break
    return ~beyond


def _set_bits(mask: np.ndarray, n: int) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(mask.astype("<u8").view(np.uint8), bitorder="little")[:n])


def _link_neighbours(bucket: np.ndarray, values: np.ndarray, radius: int) -> np.ndarray:
    """Labels of the groups within many small buckets lying one after another."""
    label, rows, n = np.arange(len(values)), planes(values), len(values)
    longest = int(np.diff(np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True])).max(initial=1))
    pairs = []
    for s in range(1, longest):
        skip, shift = divmod(s, 64)

        def moved(row):
            low = row[skip:] >> np.uint64(shift)
            if shift:
                low[:-1] |= row[skip + 1:] << np.uint64(64 - shift)
            return low

        near = _set_bits(within((row[:len(row) - skip] ^ moved(row) for row in rows),
                                radius, rows.shape[1] - skip), n - s)
        pairs.append(near[bucket[near] == bucket[near + s]][:, None] + np.array([0, s]))
    if pairs:
        a, b = np.concatenate(pairs).T
        while (label[a] != label[b]).any():
            low = np.minimum(label[a], label[b])
            np.minimum.at(label, a, low)
            np.minimum.at(label, b, low)
    return label


def _link_large(values: np.ndarray, radius: int) -> np.ndarray:
    """Labels of the groups within one bucket: reached values leave the
    search, so a dense group costs a few comparisons of all its rows."""
    label = np.full(len(values), -1)
    rest, rows = np.arange(len(values)), planes(values)
    while len(rest):
        front = [rest[0]]
        label[rest[0]] = root = rest[0]
        while front and len(rest):
            value = int(values[front.pop()])
            near = _set_bits(within((row ^ ALL if value >> i & 1 else row for i, row in enumerate(rows)),
                                    radius, rows.shape[1]), len(rest))
            if len(near):
                front += [x for x in rest[near].tolist() if label[x] < 0]
                label[rest[near]] = root
                rest = np.delete(rest, near)
                rows = planes(values[rest])
    return label


def _links(radius: int):
    """Arrow function over rows sorted by bucket: a link (a, b) from each
    fingerprint to one of its group within the bucket."""
    def groups(bucket, values, ids):
        edge = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True])
        sizes = np.diff(edge)
        size = np.repeat(sizes, sizes)
        few = np.flatnonzero((size > 1) & (size <= SMALL))
        for at in range(0, len(few), 1 << 16):
            # a bucket that a cut divides is compared again as a whole below
            part = few[max(0, at - SMALL):at + (1 << 16)]
            label = _link_neighbours(bucket[part], values[part], radius)
            yield ids[part], ids[part][label]
        for k in np.flatnonzero(sizes > SMALL):
            part = slice(edge[k], edge[k + 1])
            yield ids[part], ids[part][_link_large(values[part], radius)]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def flush(columns):
            for a, b in groups(*columns):
                other = a != b
                yield pa.RecordBatch.from_arrays([pa.array(a[other]), pa.array(b[other])], ["a", "b"])

        for batch in batches:
            bucket, values, ids = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            if not len(bucket):
                continue
            held.append((bucket, values.view(np.uint64), ids))
            if held[0][0][0] != bucket[-1] and sum(len(h[0]) for h in held) > (1 << 17):
                columns = [np.concatenate(c) for c in zip(*held)]
                cut = int(np.searchsorted(columns[0], bucket[-1]))
                yield from flush([c[:cut] for c in columns])
                held = [tuple(c[cut:] for c in columns)]
        if held:
            yield from flush([np.concatenate(c) for c in zip(*held)])

    return link


def segment_masks(distinct: int, radius: int) -> list[int]:
    """Masks of the segment sets on one of which close fingerprints agree.

    Takes the fewest segments, of which two at least agree, whose agreeing
    bits leave about eight of ``distinct`` fingerprints in a bucket by chance.
    """
    wanted = math.log2(max(distinct, 2)) - 3
    count = next(m for m in range(min(radius + 2, BITS), BITS + 1)
                 if (m - radius) * BITS / m >= wanted or m == BITS)
    edges = [BITS * i // count for i in range(count + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in itertools.combinations(parts, count - radius)]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between rows of ``prints`` (id, fingerprint; no
    fingerprint twice) that connect every pair within ``radius`` bits."""
    masks = segment_masks(prints.count(), radius)
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keyed = prints.select("id", "fingerprint", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m).cast("bigint")))
        for i, m in enumerate(signed)])).alias("key"))
    shared = keyed.groupBy("key").count().where("count > 1").select(
        "key", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    # a bucket of several blocks is compared block by block, each with each
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    cut = keyed.join(shared, "key").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    rows = cut.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"),
                      "fingerprint", "id")
    return (rows.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(_links(radius), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked within ``radius`` bits.

    Returns one row per document: ``id_col``, fingerprint (16 hex digits) and
    component_id, the least id of all documents reachable over links.  Null
    and empty texts have fingerprint 0 and link like others.  Repeated rows
    are kept; groups whose least ids are equal count as one.  A row with a
    null id is labelled with the group of its fingerprint, or null if no row
    with an id has it.
    """
    work = Workspace(docs.sparkSession)
    prints = work.write(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = work.write(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct_fingerprints")
    known = distinct.where("id is not null")
    links = near_links(known, radius)
    groups = connected_components(links)
    labelled = distinct.join(groups, distinct.id == groups.node, "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(labelled, "fingerprint", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
