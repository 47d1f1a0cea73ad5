"""Nearest neighbours by binary codes.

Codes and queries are cut into blocks, and each block of queries meets each
block of codes.  There, codes are indexed by every segment of their bits.  A
query looks up the segment values within a radius that grows until it proves
that its k nearest codes have been seen: a code that no segment has shown at
radius r differs in more than r bits of every segment.

Vectors are searched by codes whose Hamming distance follows the distance of
the vectors; the nearest codes of each block are then ranked by cosine.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flickfit.plans.workspace import Workspace

SEGMENT = 16
CODES, QUERIES = 1 << 15, 1 << 13
#: A vector's code tells for each of its projections which of the levels it exceeds, in standard deviations.
PROJECTIONS, LEVELS = 128, (-0.84, -0.25, 0.25, 0.84)
#: Codes of each block that are compared by cosine.  Among 51,000 random vectors of 64 components the nearest
#: 400 codes hold 0.98 of the true ten nearest; larger tables have more blocks and so more candidates.
CANDIDATES = 400


@lru_cache(None)
def _directions(size: int) -> np.ndarray:
    """Fixed random directions for vectors of ``size`` components, at right angles in groups of ``size``."""
    rng = np.random.default_rng(size)
    turns = [np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(-(-PROJECTIONS // size))]
    return np.concatenate(turns, axis=1)[:, :PROJECTIONS]


def encode_vectors(rows: DataFrame) -> DataFrame:
    """``(id, code, unit)`` of rows (id, vector): the binary code and the
    vector at length 1 as 32-bit numbers.

    Null components and those that are not finite count as zero.  Rows with a
    null id or a null or empty vector are left out.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for vector in batch["vector"]:
                v = np.nan_to_num(np.asarray(vector, dtype=np.float64), nan=0.0, posinf=0.0, neginf=0.0)
                v = v / (np.abs(v).max() or 1.0)
                v = v / (np.linalg.norm(v) or 1.0)
                places = v @ _directions(len(v)) * np.sqrt(len(v))
                bits = np.concatenate([places > level for level in LEVELS])
                out.append((np.packbits(bits).tobytes(), v.astype("<f4").tobytes()))
            yield pd.DataFrame({"id": batch["id"], "code": [c for c, _ in out], "unit": [u for _, u in out]})

    held = rows.where("id is not null and size(vector) > 0").select("id", F.col("vector").cast("array<double>"))
    return held.mapInPandas(encode, "id bigint, code binary, unit binary")


@lru_cache(None)
def _masks(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    return np.array([sum(1 << b for b in c) for c in itertools.combinations(range(SEGMENT), radius)], np.int64)


class SegmentIndex:
    """Codes of one block by the value of each of their segments."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        """``codes`` has one row of segments for each id."""
        self.ids, self.codes = ids, codes
        self.copies = int(np.unique(ids, return_counts=True)[1].max())  # most codes of one id
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.start = [np.r_[0, np.cumsum(np.bincount(p, minlength=1 << SEGMENT))] for p in codes.T]

    def nearest(self, code: np.ndarray, k: int, without: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of the codes of the k nearest ids, ties by least id.

        Once the first n segments were searched to radius r and the others to
        r - 1, every code within segments * r + n - 1 bits has been seen."""
        seen = np.zeros(len(self.ids), bool)
        enough, farthest = k * self.copies, None  # so many codes have k ids; the distance of the last of them
        for radius in range(SEGMENT + 1):
            open_segments = len(code) if farthest is None else min(len(code), farthest - len(code) * radius + 1)
            for s in range(open_segments):
                value = int(code[s]) ^ _masks(radius)
                first, size = self.start[s][value], self.start[s][value + 1] - self.start[s][value]
                within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                seen[self.order[np.repeat(first, size) + within, s]] = True
            found = np.flatnonzero(seen & (self.ids != without))
            distance = np.bitwise_count(self.codes[found] ^ code).sum(axis=1, dtype=np.int64)
            if len(found) >= enough:
                farthest = int(np.partition(distance, enough - 1)[enough - 1])
            if seen.all() or farthest is not None and farthest < len(code) * radius + open_segments:
                break
        if farthest is not None:
            found, distance = found[distance <= farthest], distance[distance <= farthest]
        ranked = np.lexsort((self.ids[found], distance))
        _, first = np.unique(self.ids[found[ranked]], return_index=True)  # an id with several codes counts once
        best = ranked[np.sort(first)[:k]]
        return found[best], distance[best]


def _segments(codes: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(codes), "<u2").reshape(len(codes), -1)


def _search_blocks(rows: DataFrame, queries: DataFrame, k: int,
                   rank: Callable[[pd.DataFrame, pd.DataFrame, int, np.ndarray, np.ndarray], pd.DataFrame],
                   schema: str) -> DataFrame:
    """Every query's ``k`` nearest codes in each block of rows, as ``rank``
    returns them from (queries, block, place of the query, places, distances)."""
    work = Workspace(rows.sparkSession)
    rows, queries = work.write(rows.distinct(), "codes"), work.write(queries.distinct(), "queries")
    parts = max(1, -(-rows.count() // CODES))
    turns = max(1, -(-queries.count() // QUERIES))
    block = lambda n: F.pmod(F.xxhash64("id", "code"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("turn", block(turns)).withColumn("part", every(parts))
    right = rows.withColumn("part", block(parts)).withColumn("turn", every(turns))
    columns = [field.split()[0] for field in schema.split(", ")]

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(held):
            index = SegmentIndex(held["id"].to_numpy(), _segments(held["code"]))
            for i, code in enumerate(_segments(asked["code"])):
                places, distance = index.nearest(code, k, asked["id"].iat[i])
                out.append(rank(asked, held, i, places, distance))
        return pd.concat(out) if out else pd.DataFrame({c: [] for c in columns})

    return left.groupBy("turn", "part").cogroup(right.groupBy("turn", "part")).applyInPandas(search, schema)


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``rows`` (id, code) nearest to each row of
    ``queries`` (id, code) by Hamming distance.

    Codes are 64-bit integers, or binary values of one even length.  Returns
    query_id, rank (from 1), neighbour_id and distance; ties go to the least
    id, and a row is not its own neighbour.  Rows with a null id or code are
    left out; repeated rows count once, and an id with several codes counts by
    the nearest.  Queries have fewer than ``k`` neighbours only if ``rows`` has
    too few.
    """
    def binary(df: DataFrame) -> DataFrame:
        code = F.col("code") if dict(df.dtypes)["code"] == "binary" else F.unhex(F.lpad(F.hex("code"), 16, "0"))
        return df.where("id is not null and code is not null").select("id", code.alias("code"))

    def rank(asked, held, i, places, distance):
        return pd.DataFrame({"query_id": asked["id"].iat[i], "neighbour_id": held["id"].to_numpy()[places], "distance": distance})

    found = _search_blocks(binary(rows), binary(queries), k, rank, "query_id bigint, neighbour_id bigint, distance bigint")
    best = found.groupBy("query_id", "neighbour_id").agg(F.min("distance").alias("distance"))
    return best.selectExpr(
        "query_id", "row_number() over (partition by query_id order by distance, neighbour_id) as rank",
        "neighbour_id", "distance").where(F.col("rank") <= k)


def nearest_vectors(rows: DataFrame, queries: DataFrame, k: int = 10, candidates: int = CANDIDATES) -> DataFrame:
    """The ``k`` rows of ``rows`` (id, vector) most similar to each row of
    ``queries`` (id, vector) by cosine.

    In each block of rows, the ``candidates`` nearest codes are found exactly
    and ranked by their vectors; a block with no more rows than that is
    searched in full.  Returns query_id, rank (from 1), neighbour_id,
    similarity and distance (of the codes); ties go to the least id, and a row
    is not its own neighbour.  A vector of zeros has similarity 0 to all.
    Vectors of another length than the query's are no neighbours.  Null and
    odd values are treated as by :func:`encode_vectors`.
    """
    def rank(asked, held, i, places, distance):
        unit = asked["unit"].iat[i]
        alike = np.array([len(u) == len(unit) for u in held["unit"].iloc[places]], bool)
        places, distance = places[alike], distance[alike]
        units = np.frombuffer(b"".join(held["unit"].iloc[places]), "<f4").reshape(len(places), -1 if len(places) else 0)
        similarity = (units.astype(np.float64) @ np.frombuffer(unit, "<f4") if len(places) else np.zeros(0)).round(9)
        ids = held["id"].to_numpy()[places]
        best = np.lexsort((ids, -similarity))[:k]
        return pd.DataFrame({"query_id": asked["id"].iat[i], "neighbour_id": ids[best],
                             "similarity": similarity[best], "distance": distance[best]})

    found = _search_blocks(encode_vectors(rows), encode_vectors(queries), max(k, candidates), rank,
                           "query_id bigint, neighbour_id bigint, similarity double, distance bigint")
    best = found.groupBy("query_id", "neighbour_id").agg(F.max(F.struct("similarity", -F.col("distance"))).alias("best"))
    return best.selectExpr(
        "query_id", "row_number() over (partition by query_id order by best.similarity desc, neighbour_id) as rank",
        "neighbour_id", "best.similarity", "-best.col2 as distance").where(F.col("rank") <= k)
