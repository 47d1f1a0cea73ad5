"""How the sources of a language differ in their words.

A first pass counts in how many documents each term stands and keeps the
frequent ones.  Their terms are dealt to shards of bounded size, each with a
minimal perfect hash that gives every term a slot of its own.  The shards are
broadcast, and a second pass counts the kept terms by adding to one dense
array of slots for each source.  A term that was not kept may fall on a slot
too, so each slot also stores its term for comparison.
"""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flickfit.plans.workspace import Workspace

#: Upper-case letters become lower-case, other ASCII characters but letters a space.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in bytes(range(256)).lower())
#: Terms of one shard, about.
SHARD = 1 << 13
#: Bytes of shards that are broadcast at once; a larger vocabulary takes several passes over the texts.
BROADCAST_BYTES = 64 << 20
#: Different terms, and slots, that a task holds before it passes its counts on.
HELD_TERMS, HELD_SLOTS = 1 << 18, 1 << 23
LEVELS = 32
MIX = np.uint64(0x9E3779B97F4A7C15)


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and non-ASCII characters, A-Z lower-cased."""
    return text.translate(TERM_BYTES).split()


def _place(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    """A place below ``size`` for each hash, another one at each level."""
    h = (hashes + np.uint64(level + 1)) * MIX
    h ^= h >> np.uint64(32)
    h *= MIX
    h ^= h >> np.uint64(32)
    return ((h * MIX >> np.uint64(33)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Slots 0 to n-1 for the n terms it was made from.

    Level by level, terms that have a place to themselves stay there and the
    others go on to the next level; a term's slot is the number of taken
    places before its own.  Terms left after the last level, such as two with
    equal hashes, are listed.
    """

    def __init__(self, levels: list[np.ndarray], stored: pa.Array):
        self.levels, self.stored = levels, stored
        self.ranks, taken = [], 0
        for level in levels:
            self.ranks.append(taken + np.cumsum(level) - level)
            taken += int(level.sum())
        self.listed = {t: k for k, t in enumerate(stored[taken:].to_pylist(), taken)}

    @classmethod
    def build(cls, keys: list[bytes]) -> PerfectHash:
        hashes = np.array([xxhash.xxh64_intdigest(k, 42) for k in keys], np.uint64)
        rest, order, levels = np.arange(len(keys)), [], []
        while len(rest) and len(levels) < LEVELS:
            place = _place(hashes[rest], len(levels), size := 2 * len(rest))
            alone = np.bincount(place, minlength=size) == 1
            own = alone[place]
            order.append(rest[own][np.argsort(place[own])])
            levels.append(alone)
            rest = rest[~own]
        order = np.concatenate([*order, rest]).tolist()
        return cls(levels, pa.array([keys[k] for k in order], pa.binary()))

    def slots(self, keys: list[bytes], hashes: np.ndarray) -> np.ndarray:
        """The slot of each term, -1 for terms that have none."""
        slot, rest = np.full(len(keys), -1), np.arange(len(keys))
        for k, (level, rank) in enumerate(zip(self.levels, self.ranks)):
            place = _place(hashes[rest], k, len(level))
            own = level[place]
            slot[rest[own]] = rank[place[own]]
            rest = rest[~own]
        for k in rest if self.listed else ():
            slot[k] = self.listed.get(keys[k], -1)
        found = np.flatnonzero(slot >= 0)
        same = pc.equal(self.stored.take(pa.array(slot[found])), pa.array([keys[k] for k in found], pa.binary()))
        slot[found[~same.to_numpy(zero_copy_only=False)]] = -1
        return slot

    def packed(self) -> tuple[list[int], bytes]:
        return [len(x) for x in self.levels], np.packbits(np.concatenate([*self.levels, np.zeros(0, bool)])).tobytes()

    @classmethod
    def unpacked(cls, sizes: list[int], bits: bytes, stored: list[bytes]) -> PerfectHash:
        flat = np.unpackbits(np.frombuffer(bits, np.uint8), count=sum(sizes)).astype(bool)
        return cls(np.split(flat, np.cumsum(sizes))[:-1] if sizes else [], pa.array(stored, pa.binary()))


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, term, documents) of rows (lang, source, text), summed up in part."""
    held: dict[str, Counter] = defaultdict(Counter)

    def flush():
        for lang, counts in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counts), pa.string()), pa.array(list(counts), pa.binary()).cast(pa.string()),
                 pa.array(list(counts.values()), pa.int64())], ["lang", "term", "documents"])
        held.clear()

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(2)):
            held[lang].update(set(terms(text.as_py())))
            if len(held[lang]) > HELD_TERMS:
                yield from flush()
    yield from flush()


def frequent_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """(lang, term) of the terms in at least ``min_documents`` rows of a language."""
    return (texts.mapInArrow(_document_counts, "lang string, term string, documents bigint")
            .groupBy("lang", "term").agg(F.sum("documents").alias("documents"))
            .where(F.col("documents") >= min_documents).select("lang", "term"))


def _build_shard(key: tuple, table: pa.Table) -> pa.Table:
    made = PerfectHash.build(table.column("term").cast(pa.binary()).to_pylist())
    sizes, bits = made.packed()
    return pa.table({
        "lang": pa.array([key[0].as_py()], pa.string()), "shards": pa.array([table.column("shards")[0].as_py()], pa.int64()),
        "shard": pa.array([key[1].as_py()], pa.int64()), "sizes": pa.array([sizes], pa.list_(pa.int32())),
        "bits": pa.array([bits], pa.binary()), "terms": pa.array([made.stored.cast(pa.string()).to_pylist()], pa.list_(pa.string()))})


def hash_shards(kept: DataFrame) -> DataFrame:
    """Perfect hashes over the terms (lang, term), about SHARD terms in each.

    Returns (lang, shards, shard, sizes, bits, terms): the number of shards of
    the language, this one's, its levels, and its terms by slot."""
    sizes = kept.groupBy("lang").agg(F.ceil(F.count("*") / SHARD).alias("shards"))
    dealt = kept.join(sizes, "lang").withColumn("shard", F.pmod(F.xxhash64("term"), F.col("shards")))
    return dealt.groupBy("lang", "shard").applyInArrow(
        _build_shard, "lang string, shards bigint, shard bigint, sizes array<int>, bits binary, terms array<string>")


def _count_in_slots(shared):
    """Arrow function: occurrences of the terms in the broadcast shards, by
    source, from rows (lang, source, text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[str, dict[int, PerfectHash]] = defaultdict(dict)
        total = {}
        for lang, n, shard, sizes, bits, stored in shared.value:
            shards[lang][shard], total[lang] = PerfectHash.unpacked(sizes, bits, stored), n
        counted: dict[tuple, dict[int, np.ndarray]] = defaultdict(dict)
        held: dict[tuple, Counter] = defaultdict(Counter)

        def add():
            """From the terms at hand into the slots."""
            for (lang, source), counts in held.items():
                keys, numbers = list(counts), np.fromiter(counts.values(), np.int64, len(counts))
                hashes = np.fromiter((xxhash.xxh64_intdigest(k, 42) for k in keys), np.uint64, len(keys))
                # as Spark's pmod of the signed hash
                dealt = hashes.view(np.int64) % total[lang]
                order = np.argsort(dealt, kind="stable")
                edge = np.flatnonzero(np.r_[True, np.diff(dealt[order]) != 0, True]) if len(order) else [0]
                for a, b in itertools.pairwise(edge):
                    own = order[a:b]
                    made = shards[lang].get(int(dealt[own[0]]))
                    if made is None:
                        continue
                    slot = made.slots([keys[k] for k in own], hashes[own])
                    dense = counted[lang, source].setdefault(int(dealt[own[0]]), np.zeros(len(made.stored), np.int64))
                    np.add.at(dense, slot[slot >= 0], numbers[own][slot >= 0])
            held.clear()

        def flush():
            for (lang, source), dense in counted.items():
                for shard, numbers in dense.items():
                    slot = np.flatnonzero(numbers)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(slot), pa.string()), pa.array([source] * len(slot), pa.string()),
                         pa.array(np.full(len(slot), shard)), pa.array(slot.astype(np.int32)), pa.array(numbers[slot])],
                        ["lang", "source", "shard", "slot", "n"])
            counted.clear()

        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if lang in shards:
                    held[lang, source].update(terms(text.as_py()))
            if sum(map(len, held.values())) > HELD_TERMS:
                add()
            if sum(len(x) for d in counted.values() for x in d.values()) > HELD_SLOTS:
                yield from flush()
        add()
        yield from flush()

    return count


def recount(texts: DataFrame, shards: DataFrame) -> DataFrame:
    """(lang, source, shard, slot, n): occurrences of each term in ``shards``.

    The driver sees the sizes of all shards, but at most BROADCAST_BYTES of
    their contents at a time."""
    spark = texts.sparkSession
    weight = F.length("bits") + F.aggregate("terms", F.lit(0), lambda s, t: s + F.octet_length(t) + 16)
    parts, size = [[]], 0
    for shard, own in shards.select(F.xxhash64("lang", "shard"), weight).collect():
        if size + own > BROADCAST_BYTES and parts[-1]:
            parts.append([])
            size = 0
        parts[-1].append(shard)
        size += own
    counted = None
    for part in parts:
        rows = shards.where(F.xxhash64("lang", "shard").isin(part)).select(
            "lang", "shards", "shard", "sizes", "bits", F.transform("terms", lambda t: t.cast("binary")))
        shared = spark.sparkContext.broadcast([tuple(r) for r in rows.collect()])
        found = texts.mapInArrow(_count_in_slots(shared), "lang string, source string, shard bigint, slot int, n bigint")
        counted = found if counted is None else counted.unionByName(found)
    return counted.groupBy("lang", "source", "shard", "slot").agg(F.sum("n").alias("n"))


def rates(n: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """1 + floor(1000000000 * n / whole), exact for n < whole < 9 * 10**15."""
    value, rest = np.zeros_like(n), n
    for _ in range(3):
        rest = rest * 1000
        value = value * 1000 + rest // whole
        rest = rest % whole
    return value + 1


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per row (lang, shard, size of the shard, terms of the language, sources
    with their totals, cells): what the shard's terms add to the distance of
    each two sources (``other``), and the terms that a source has more of than
    its language (``slot``)."""
    for batch in batches:
        for lang, shard, size, kept, sources, cells in zip(*batch.columns):
            names, totals = sources.values.field("source").to_pylist(), sources.values.field("total").to_numpy()
            number = {s: k for k, s in enumerate(names)}
            counts = np.zeros((len(names), size.as_py()), np.int64)
            if cells.is_valid:
                at = [number[s] for s in cells.values.field("source").to_pylist()]
                counts[at, cells.values.field("slot").to_numpy()] = cells.values.field("n").to_numpy()
            smooth = 5 * kept.as_py()
            own = rates(counts + 5, np.broadcast_to((totals + smooth)[:, None], counts.shape))
            whole = rates(counts.sum(axis=0) + 5, np.int64(totals.sum() + smooth))
            for k, name in enumerate(names):
                apart = np.abs(own[k + 1:] - own[k]).sum(axis=1)
                more = np.flatnonzero((counts[k] > 0) & (own[k] > whole))
                n, m = len(apart), len(more)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang.as_py()] * (n + m), pa.string()), pa.array([name] * (n + m), pa.string()),
                     pa.array(names[k + 1:] + [None] * m, pa.string()), pa.array(np.full(n + m, shard.as_py())),
                     pa.array(np.r_[np.zeros(n, np.int32), more.astype(np.int32)]),
                     pa.array(np.r_[apart, (own[k] - whole)[more]])], ["lang", "source", "other", "shard", "slot", "value"])


def diverging_sources(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      min_documents: int = 30, top: int = 50) -> DataFrame:
    """Compare the sources of each language by their frequent terms.

    Terms are runs of ASCII letters and non-ASCII characters, A-Z lower-cased;
    a language keeps those in at least ``min_documents`` of its rows.  A kept
    term's rate in a source is 1 + floor(10**9 * (count + 5) / (N + 5 * V)),
    N being the source's occurrences of all V kept terms; the language's rate
    is that of all its sources together.  Returns (lang, source, part, item,
    value, rank): for part ``pair`` every other source of the language with
    the summed difference of all rates, for part ``term`` the ``top`` terms
    that the source has and uses more than its language, with the difference.
    Ranks are by value, largest first, then by item.  Null texts, languages
    and sources count as empty ones.  Each row is a document.

    A task compares all sources of a language for SHARD terms at a time, so it
    holds as many counts for each source.
    """
    work = Workspace(docs.sparkSession)
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"))],
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    shards = work.write(hash_shards(work.write(frequent_terms(texts, min_documents), "frequent_terms")), "term_shards")
    counted = work.write(recount(texts, shards), "term_counts")
    groups = work.write(
        texts.select("lang", "source").distinct().join(
            counted.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total")), "source_totals")
    sources = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"))
    cells = counted.groupBy("lang", "shard").agg(F.collect_list(F.struct("source", "slot", "n")).alias("cells"))
    kept = shards.groupBy("lang").agg(F.sum(F.size("terms")).cast("bigint").alias("kept"))
    blocks = (shards.select("lang", "shard", F.size("terms").alias("size")).join(kept, "lang").join(sources, "lang")
              .join(cells, ["lang", "shard"], "left").select("lang", "shard", "size", "kept", "sources", "cells"))
    found = work.write(blocks.mapInArrow(
        _compare, "lang string, source string, other string, shard bigint, slot int, value bigint"), "term_differences")

    apart = found.where("other is not null").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    apart = groups.select("lang", "source").join(
        groups.select("lang", F.col("source").alias("other")), "lang").where("source < other").join(
        apart, ["lang", "source", "other"], "left").withColumn("value", F.coalesce("value", F.lit(0)))
    pairs = apart.select("lang", F.explode(F.array(
        F.struct("source", F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("source").alias("item"))))
        .alias("both"), "value").select("lang", "both.source", F.lit("pair").alias("part"), "both.item", "value")
    named = shards.select("lang", "shard", F.posexplode("terms").alias("slot", "item"))
    more = found.where("other is null").join(named, ["lang", "shard", "slot"]).select(
        "lang", "source", F.lit("term").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).unionByName(ranked(more).where(F.col("rank") <= top))
