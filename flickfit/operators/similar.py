"""Items that the same users rate alike.

Two items are compared over the users who rated both.  Writing out every pair
of every user's items would grow with the square of a user's activity, so a
user's ratings travel together, as one row of two arrays:

* The items with the most ratings are compared among themselves: each task adds
  up all their pairs, for its share of the users, in an array of fixed size.
* The other items fall into groups.  A user's row goes once to each group of
  which the user rated an item, and the group's task compares its items with all
  that their users rated.  It returns no more than the best of them, so pairs are
  neither stored nor shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flickfit.operators.ranking import global_row_number

BLOCK = 1024                 # items that are compared in an array of fixed size
TASK_ROWS = 4_000_000        # ratings of one task
CHUNK_PAIRS = 4_000_000      # pairs held at once within a task
SUMS = ("n_common", "product", "square_a", "square_b")
NOTHING = 1e-12              # smaller sums of squares say nothing about the direction


def _pair_sums(left: pd.DataFrame, right: pd.DataFrame, size: int) -> np.ndarray:
    """The four sums for all pairs of an item of ``left`` with one of
    ``right`` (user, place, dev; sorted by user), as rows of a flat array."""
    total = np.zeros((len(SUMS), size * size))
    users, begin, count = np.unique(right["user"].to_numpy(), return_index=True, return_counts=True)
    if not len(users):
        return total
    at = np.minimum(np.searchsorted(users, left["user"].to_numpy()), len(users) - 1)
    partners = np.where(users[at] == left["user"].to_numpy(), count[at], 0)
    done = np.cumsum(partners)
    cuts = np.searchsorted(done, np.arange(CHUNK_PAIRS, done[-1] + CHUNK_PAIRS, CHUNK_PAIRS) if len(done) else [], side="left") + 1
    for lo, hi in zip(np.r_[0, cuts[:-1]], np.minimum(cuts, len(left))):
        n = partners[lo:hi]
        a = np.repeat(np.arange(lo, hi), n)
        b = np.repeat(begin[at[lo:hi]], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        cell = left["place"].to_numpy()[a] * size + right["place"].to_numpy()[b]
        x, y = left["dev"].to_numpy()[a], right["dev"].to_numpy()[b]
        for i, weights in enumerate((None, x * y, x * x, y * y)):
            total[i] += np.bincount(cell, weights, minlength=size * size)
    return total


def _alike(n_common, product, square_a, square_b, shrink: float):
    return product / (square_a * square_b) ** 0.5 * n_common / (n_common + shrink)


def _best(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` rows of each ``no`` with the greatest similarity, then the smallest ``other``."""
    found = found.iloc[np.lexsort((found["other"], -found["similarity"], found["no"]))]
    return found[found.groupby("no").cumcount() < k]


def _nearest(users: pa.Table, chosen, known: np.ndarray, n_items: int, k: int, shrink: float) -> pd.DataFrame:
    """``(no, other, similarity, n_common)``: the best ``k`` for each item that
    ``chosen`` picks, and of these items the best ``k`` for each of ``known``.

    ``users`` has user, nos and devs.  Sums run over the users in their order, so
    a pair's similarity is the same from both sides.
    """
    users = users.sort_by("user").combine_chunks()
    size = users["nos"].combine_chunks().value_lengths().to_numpy()
    no, dev = (users[c].combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("nos", "devs"))
    begin, owner = np.cumsum(size) - size, np.repeat(np.arange(len(size)), size)
    own = np.flatnonzero(chosen(no))
    own = own[np.argsort(no[own], kind="stable")]
    # whole items, as many at a time as have CHUNK_PAIRS pairs
    first = np.flatnonzero(np.r_[True, no[own][1:] != no[own][:-1]][:len(own)])
    pairs = np.add.reduceat(size[owner[own]].astype("int64"), first) if len(own) else first
    cuts = first[np.r_[True, np.diff(np.cumsum(pairs) // CHUNK_PAIRS) > 0][:len(first)]]
    best, mirrored = [], []
    for lo, hi in zip(cuts, np.r_[cuts[1:], len(own)]):
        n = size[owner[own[lo:hi]]]
        a = np.repeat(own[lo:hi], n)
        b = np.repeat(begin[owner[own[lo:hi]]] - np.cumsum(n) + n, n) + np.arange(n.sum())
        pair, place = np.unique(no[a].astype("int64") * n_items + no[b], return_inverse=True)
        x, y = dev[a], dev[b]
        n_common, product, square_a, square_b = (np.bincount(place, weights, len(pair)) for weights in (None, x * y, x * x, y * y))
        told = np.flatnonzero((pair // n_items != pair % n_items) & (product > 0) & (square_a >= NOTHING) & (square_b >= NOTHING))
        similarity = np.round(_alike(*(v[told] for v in (n_common, product, square_a, square_b)), shrink), 9)
        found = pd.DataFrame({"no": pair[told] // n_items, "other": pair[told] % n_items, "similarity": similarity,
                              "n_common": n_common[told].astype("int64")})
        found = found[found["similarity"] > 0]
        best.append(_best(found, k))
        back = found[np.isin(found["other"], known)].rename(columns={"no": "other", "other": "no"})
        mirrored = [_best(pd.concat([*mirrored, back]), k)]
    return pd.concat([*best, *mirrored]) if best else pd.DataFrame({c: [] for c in ("no", "other", "similarity", "n_common")})


def _by_group(users: DataFrame, known: list[int], groups: int) -> DataFrame:
    """Each user's row, once for every group that holds an item of the user's other than ``known``."""
    others = F.filter("nos", lambda no: ~no.isin(known))
    return users.select(F.explode(F.array_distinct(F.transform(others, lambda no: no % groups))).alias("group"), "user", "nos", "devs")


def similar_items(ratings: DataFrame, ws, k: int = 10, shrink: float = 14.0, user: str = "userId",
                  item: str = "movieId", rating: str = "rating", block: int = BLOCK, task_rows: int = TASK_ROWS) -> DataFrame:
    """``(item, rank, similar_<item>, similarity, n_common)``: the ``k`` items
    most alike to each.

    ``ratings`` has one row for each user and item.  Ratings are taken from
    their user's mean; the cosine over the common users is multiplied by
    n_common / (n_common + shrink) and rounded to nine decimals.  Only positive
    similarities count, and ties go to the smaller item.
    """
    spark = ratings.sparkSession
    rows = ratings.select(F.col(user).alias("user"), F.col(item).alias("item"), F.col(rating).cast("double").alias("r")).where("user is not null")
    items = global_row_number(rows.where("item is not null").groupBy("item").count(), [F.col("item")], "no")
    items = ws.write(items.select("item", "count", (F.col("no") - 1).cast("int").alias("no")), "similar_item_numbers")
    n_items = items.count()
    known = [r["no"] for r in items.orderBy(F.desc("count"), "no").limit(block).collect()]
    # equal ratings lie together, which compresses well
    rated = F.sort_array(F.collect_list(F.when(F.col("no").isNotNull(), F.struct("r", "no"))))
    users = ws.write(rows.join(items.select("item", "no"), "item", "left").groupBy("user").agg(F.avg("r").alias("mean"), rated.alias("rated"))
                     .where(F.size("rated") > 1).select("user", F.col("rated.no").alias("nos"), F.transform(
                         "rated", lambda x: x.r - F.col("mean")).alias("devs")), "similar_item_users")

    places = spark.createDataFrame(list(enumerate(known)), "place int, no int")
    placed = users.select("user", F.inline(F.arrays_zip("nos", "devs")).alias("no", "dev")).join(F.broadcast(places), "no")
    sizes = users.agg(F.sum(F.size("nos")), F.sum(F.size("nos").cast("bigint") * F.size("nos"))).first()
    splits, groups = (max(1, -(-(n or 0) // task_rows)) for n in sizes)

    def add_up(held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("user", kind="stable")
        total = _pair_sums(held, held, block)
        cell = np.flatnonzero(total[0])
        cell = cell[cell // block < cell % block]
        no = np.array(known)
        return pd.DataFrame({"a": no[cell // block], "b": no[cell % block], **{name: total[s][cell] for s, name in enumerate(SUMS)}})

    sums = placed.groupBy(F.pmod(F.xxhash64("user"), F.lit(splits))).applyInPandas(
        add_up, "a int, b int, " + ", ".join(f"{name} double" for name in SUMS))
    sums = sums.groupBy("a", "b").agg(*[F.sum(name).alias(name) for name in SUMS])
    alike = sums.where((F.col("square_a") >= NOTHING) & (F.col("square_b") >= NOTHING)).select(
        "a", "b", F.round(_alike(*map(F.col, SUMS), shrink), 9).alias("similarity"), F.col("n_common").cast("bigint").alias("n_common"))
    among_known = alike.where("similarity > 0").select(F.inline(F.array(
        F.struct(F.col("a").alias("no"), F.col("b").alias("other")), F.struct(F.col("b").alias("no"), F.col("a").alias("other")))),
        "similarity", "n_common")

    def nearest(key: tuple, held: pa.Table) -> pa.Table:
        group, known_nos = key[0].as_py(), np.array(known)
        found = _nearest(held, lambda no: (no % groups == group) & ~np.isin(no, known_nos), known_nos, n_items, k, shrink)
        return pa.Table.from_pandas(found, schema, preserve_index=False)

    schema = pa.schema([("no", pa.int32()), ("other", pa.int32()), ("similarity", pa.float64()), ("n_common", pa.int64())])
    found = among_known.unionByName(_by_group(users, known, groups).groupBy("group").applyInArrow(
        nearest, "no int, other int, similarity double, n_common bigint"))
    ranked = found.withColumn("rank", F.expr(
        "bigint(row_number() over (partition by no order by similarity desc, other))")).where(F.col("rank") <= k)
    named = ranked.join(items.select(F.col("no").alias("other"), F.col("item").alias("similar")), "other").join(items, "no")
    return named.select(F.col("item").alias(item), "rank", F.col("similar").alias(f"similar_{item}"), "similarity", "n_common")
