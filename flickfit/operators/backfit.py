"""Jointly penalised movie, user, release-year and genre effects.

The sequential pass fits each effect once, given the earlier ones.  The
joint fit minimises

    sum over rows (rating - mu - b_movie - b_user - b_year - b_genre)^2
        + L * (sum of all squared effects)

with mu fixed, one row standing for each genre of a rating.  Conjugate
gradients with a diagonal preconditioner solve it, in few steps because of
two changes to the unknowns:

* users are eliminated: given the rest, a user's effect is the sum of the
  residuals over (n + L), so a step needs one aggregate by user and one back;
* instead of its own effect a movie has its whole level ``a``, which includes
  the mean year and genre effects of its ratings.  A movie and its release
  year explain the same rows, which makes the plain problem slow to solve;
  ``a`` is settled by the ratings alone, and years and genres meet it only in
  the penalty.

Every vector and matrix is a table: ratings collapse to (user, cell) pairs, a
cell being a movie with its year and genres, and the matrix over movies, years
and genres has a few entries for each movie.  The pairs are shuffled once and then
held by user, in few parts: a step brings the levels of the cells to them, finds
each user's effect where the user's pairs lie and sends back sums by cell.
Genre texts are packed (``Drama|War``); exploded rows give the same effects.
NULL key values are levels of their own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from flickfit.operators.packed import SEPARATOR, attach

#: Levels of up to so many cells are broadcast to the pairs; larger tables are joined by a shuffle.
BROADCAST_CELLS = 4_000_000
#: Smaller coefficients are rounding errors of a difference that is zero.
NOTHING = 1e-12


def _level(kind: str, value: Column) -> Column:
    """The name of an unknown: its kind, and the key as text unless NULL."""
    return F.concat(F.lit(kind), F.coalesce(F.concat(F.lit(":"), value.cast("string")), F.lit("")))


def _entry(level: Column, coef) -> Column:
    return F.struct(level.alias("j"), coef.cast("double").alias("coef"))


def _system(cells: DataFrame, penalty: float, ws) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The parts of the problem that the ratings' values do not touch.

    ``cells`` has (c, movie, year, genres, pieces, n).  Returns
    centre (movie, j, share): the mean year and genre effects in a movie's level,
    shape (c, j, coef): a cell's level as a sum over unknowns,
    normal (i, j, s): the matrix over movies, years and genres, users left out,
    and counts (j, n): the exploded rows of each year and genre.
    """
    total, lam = (F.size("pieces") * F.col("n")).alias("total"), F.lit(float(penalty))
    genre_share = 1 / F.size("pieces")
    items = F.concat(F.array(_entry(_level("y", F.col("year")), F.lit(1))),
                     F.transform("pieces", lambda g: _entry(_level("g", g), genre_share)))
    movies = cells.select("c", _level("m", F.col("movie")).alias("movie"), total)
    parts = cells.select("c", _level("m", F.col("movie")).alias("movie"), total, F.inline(items))
    per_movie = movies.groupBy("movie").agg(F.sum("total").alias("rows"))
    centre = ws.write(parts.groupBy("movie", "j").agg(F.sum(F.col("total") * F.col("coef")).alias("s"))
                      .join(per_movie, "movie").select("movie", "j", (F.col("s") / F.col("rows")).alias("share")), "joint_centres")

    apart = parts.select("c", "j", "coef").unionByName(
        movies.join(centre, "movie").select("c", "j", (-F.col("share")).alias("coef")))
    apart = apart.groupBy("c", "j").agg(F.sum("coef").alias("coef")).where(F.abs("coef") > NOTHING)
    shape = ws.write(movies.select("c", F.col("movie").alias("j"), F.lit(1.0).alias("coef")).unionByName(apart), "joint_shapes")

    # squares of sums over unknowns, each with its weight, make up the matrix
    entries = F.collect_list(F.struct("j", "coef")).alias("entries")
    levels = shape.groupBy("c").agg(entries).join(movies, "c").select(F.col("total").cast("double").alias("weight"), "entries")
    shrunk = centre.select("movie", "j", (-F.col("share")).alias("coef")).groupBy("movie").agg(entries).select(
        lam.alias("weight"), F.concat("entries", F.array(_entry(F.col("movie"), F.lit(1)))).alias("entries"))
    counts = ws.write(parts.groupBy("j").agg(F.round(F.sum(F.col("total") * F.col("coef"))).cast("bigint").alias("n")), "joint_counts")
    own = counts.select(lam.alias("weight"), F.array(_entry(F.col("j"), F.lit(1))).alias("entries"))
    texts = cells.where(F.size("pieces") > 1).groupBy("pieces").agg(F.sum("n").alias("n"))
    genres = texts.select("pieces", "n", F.posexplode("pieces").alias("at", "piece")).select(
        F.col("n").cast("double").alias("weight"), F.transform("pieces", lambda g, i: _entry(
            _level("g", g), (i == F.col("at")).cast("int") - genre_share)).alias("entries"))
    squares = levels.unionByName(shrunk).unionByName(own).unionByName(genres)
    pairs = squares.select("weight", "entries", F.inline("entries").alias("i", "one")).select(
        "weight", "i", "one", F.inline("entries").alias("j", "other"))
    normal = ws.write(pairs.groupBy("i", "j").agg(F.sum(F.col("weight") * F.col("one") * F.col("other")).alias("s")), "joint_matrix")
    return centre, shape, normal, counts


def joint_effects(rows: DataFrame, keys: list[str], labels: list[str], penalty: float,
                  mu: float, ws, target: str = "rating", tol: float = 3e-4,
                  max_steps: int = 300) -> DataFrame:
    """``(effect, level, b, n)`` of the joint fit for keys (movie, user, year,
    genre) in that order; ``level`` is the key as text, NULL for NULL, and
    ``n`` counts the level's exploded rows.

    Steps end when the last three have moved all effects together by less than
    ``tol`` (root of the sum of squares, at most), which leaves errors far below
    it; a fit that does not get there raises an error.  ``penalty`` must be
    positive."""
    rows = rows.select(*[F.col(k).alias(n) for k, n in zip(keys, ("movie", "user", "year", "genres"))],
                       (F.col(target) - F.lit(mu)).alias("e"))
    pieces = F.coalesce(F.split("genres", SEPARATOR, -1), F.array(F.lit(None).cast("string")))
    cells = ws.write(rows.groupBy("movie", "year", "genres").agg(F.count("*").alias("n"))
                     .select(F.monotonically_increasing_id().alias("c"), "*", pieces.alias("pieces")), "joint_cells")
    placed = attach(rows, cells.withColumn("cell", F.struct("c", F.size("pieces").alias("w"))),
                    ["movie", "year", "genres"], "cell", "cell")
    # each part returns a sum for most cells, so there are no more parts than keep all cores busy
    parts = 2 * rows.sparkSession.sparkContext.defaultParallelism
    pairs = placed.groupBy("user", F.col("cell.c").alias("c")).agg(
        F.sum("cell.w").alias("w"), F.sum(F.col("cell.w") * F.col("e")).alias("e")) \
        .repartition(parts, "user").sortWithinPartitions("user").persist()
    try:
        return _solve(pairs, cells, labels, penalty, ws, tol, max_steps)
    finally:
        pairs.unpersist()


def _solve(pairs: DataFrame, cells: DataFrame, labels: list[str], penalty: float, ws, tol: float, max_steps: int) -> DataFrame:
    """The joint fit of the pairs (user, c, w, e), which lie together by user."""
    lam, each_user = F.lit(float(penalty)), Window.partitionBy("user")
    centre, shape, normal, counts = _system(cells, penalty, ws)
    few = cells.count() <= BROADCAST_CELLS

    def with_levels(values: DataFrame, name: str) -> DataFrame:
        """The pairs with ``v``, the level of their cell under the unknowns (j, ``name``)."""
        found = shape.join(values.select("j", name), "j").groupBy("c").agg(F.sum(F.col("coef") * F.col(name)).alias("v"))
        return pairs.join(F.broadcast(found) if few else found, "c")

    def by_cell(found: DataFrame, residual: Column, left: Column) -> DataFrame:
        """Sums of ``left``, which may use ``b``, the effect of the pair's user on ``residual``."""
        b = F.sum(residual).over(each_user) / (F.sum("w").over(each_user) + lam)
        return found.withColumn("b", b).groupBy("c").agg(F.sum(left).alias("v"))

    def by_unknown(found: DataFrame) -> DataFrame:
        return shape.join(found, "c").select("j", (F.col("coef") * F.col("v")).alias("v"))

    # r: what is left of the right side; p: search direction; d: the matrix's diagonal
    start = by_unknown(by_cell(pairs, F.col("e"), F.col("e") - F.col("w") * F.col("b"))).groupBy("j").agg(F.sum("v").alias("r"))
    state = normal.where("i = j").select("j", F.col("s").alias("d")).join(start, "j", "left").select(
        "j", "d", F.lit(0.0).alias("x"), F.coalesce("r", F.lit(0.0)).alias("r"))
    state = ws.write(state.withColumn("p", F.col("r") / F.col("d")), "joint_steps")
    size = state.agg(F.sum(F.col("r") ** 2 / F.col("d"))).first()[0] or 0.0
    moved = []
    while size > penalty * (tol / 1000) ** 2 and (len(moved) < 3 or sum(moved[-3:]) > penalty * tol ** 2):
        if len(moved) == max_steps:
            raise RuntimeError(f"the joint fit still moved by {math.sqrt(sum(moved[-3:]) / penalty):.2g} after {max_steps} steps")
        moves = by_cell(with_levels(state, "p"), F.col("w") * F.col("v"), -F.col("w") * F.col("b"))
        product = normal.join(state.select(F.col("j").alias("i"), "p"), "i").select("j", (F.col("s") * F.col("p")).alias("v")) \
            .unionByName(by_unknown(moves)).groupBy("j").agg(F.sum("v").alias("q"))
        sums = {"size": F.col("r") ** 2 / F.col("d"), "pq": F.col("p") * F.col("q"),
                "rq": F.col("r") * F.col("q") / F.col("d"), "qq": F.col("q") ** 2 / F.col("d")}
        seen = Observation()
        state = ws.write(state.join(product, "j").observe(seen, *[F.sum(x).alias(n) for n, x in sums.items()]), "joint_steps")
        size, pq, rq, qq = (seen.get[n] for n in sums)
        length = size / pq
        moved.append(length * size)
        before, size = size, max(0.0, size - 2 * length * rq + length ** 2 * qq)
        left = F.col("r") - length * F.col("q")
        state = state.select("j", "d", (F.col("x") + length * F.col("p")).alias("x"), left.alias("r"),
                             (left / F.col("d") + size / before * F.col("p")).alias("p"))

    state = ws.write(state.select("j", "x"), "joint_unknowns")
    users = with_levels(state, "x").groupBy("user").agg(
        (F.sum(F.col("e") - F.col("w") * F.col("v")) / (F.sum("w") + lam)).alias("b"), F.sum("w").alias("n"))
    inner = centre.join(state, "j").groupBy("movie").agg(F.sum(F.col("share") * F.col("x")).alias("inner"))
    sizes = cells.groupBy(_level("m", F.col("movie")).alias("movie")).agg(F.sum(F.size("pieces") * F.col("n")).alias("n"))
    movies = state.join(inner, F.col("j") == F.col("movie")).drop("movie").join(sizes, F.col("j") == F.col("movie")).select(
        "j", (F.col("x") - F.col("inner")).alias("b"), "n")
    found = movies.unionByName(state.join(counts, "j").select("j", F.col("x").alias("b"), "n"))
    kind = F.left("j", F.lit(1))
    return ws.write(found.select(
        F.when(kind == "m", labels[0]).when(kind == "y", labels[2]).otherwise(labels[3]).alias("effect"),
        F.when(F.length("j") > 1, F.substring("j", F.lit(3), F.length("j"))).alias("level"), "b", "n")
        .unionByName(users.select(F.lit(labels[1]).alias("effect"), F.col("user").cast("string").alias("level"), "b", "n")),
        "joint_effects")
