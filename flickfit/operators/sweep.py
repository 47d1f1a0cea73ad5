"""Penalty sweeps in one pass over the users.

Fitting each penalty separately repeats every aggregate and join per grid
value.  Here one sum and one count per level of the first key serve all
penalties.  The rows then go to the tasks by their second key, the user, as
narrow as they are: a task meets all rows of a user together, so it works out
the user's effect and what is left of each row for the whole grid at once, and
nothing that is as wide as the grid is stored or shuffled for each user.

Later keys, such as year and genres, have few levels.  The errors that are left
before them are added up for each combination of their levels, with their
squares; those sums are all that the later effects and the scores need.

A last key may be packed (``Drama|War``).  Its model is defined on one row for
each piece, but up to that key all pieces of a row have the same residual, so
the row is not exploded: it is added to the sums of each of its pieces.  There are
few pieces however many texts they make up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flickfit.operators.packed import SEPARATOR, attach
from flickfit.operators.ranking import global_row_number


def _whole_users(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The rows, sorted by user, in tables that end with a user's last row,
    each with the places where its users begin."""
    def begins(table: pa.Table) -> np.ndarray:
        user = table["user"].combine_chunks()
        now, before = user[1:], user[:-1]
        other = pc.and_not(pc.fill_null(pc.not_equal(now, before), True), pc.and_(now.is_null(), before.is_null()))
        return np.r_[0, np.flatnonzero(other.to_numpy(zero_copy_only=False)) + 1]

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = int(begins(pa.Table.from_batches([batch]))[-1])
        if waiting and not last and batch["user"][0] == waiting[-1]["user"][0]:
            waiting.append(batch)   # still the same user
            continue
        table = pa.Table.from_batches([*waiting, batch.slice(0, last)])
        if table.num_rows:
            yield table, begins(table)
        waiting = [batch.slice(last)]
    if waiting:
        table = pa.Table.from_batches(waiting)
        yield table, begins(table)


def _fold_errors(rows: DataFrame, means: dict[int, float | None], penalties: tuple[list[float], list[float]],
                 parts: int, ws, name: str) -> DataFrame:
    """``(model, part, n_fit, n_held, points)``: what the effects of items and
    users leave of the ratings.

    ``rows`` has item, user, part (from 0; an array adds the row to several parts),
    weight, value and fold.  Model k is
    fitted on the rows of all folds but k, from the mean ``means[k]``, and leaves
    out the rows of fold k whose item or user it does not know.  ``points`` has for
    each penalty the sums of what is left of the fitted rows and of the held rows,
    and of the latter's squares.
    """
    sums = [F.sum(F.when(F.col("fold") != k, x)).alias(f"{kind}{k}")
            for k in means for kind, x in (("s", F.col("weight") * F.col("value")), ("n", F.col("weight")))]
    items = rows.groupBy("item").agg(F.struct(*sums).alias("sums"))
    if ws is not None:
        items = ws.write(items, f"{name}_items")
    together = attach(rows, items, ["item"], "sums", "sums").select(
        "user", "part", "weight", "value", "fold", *[F.coalesce(f"sums.{kind}{k}", F.lit(0)).cast("double").alias(f"{kind}{k}")
                                                     for k in means for kind in "sn"])
    first, second = (np.array(values) for values in penalties)
    size = len(first)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {k: np.zeros((parts, 2 + 3 * size)) for k in means}
        for table, begin in _whole_users(batches):
            weight, value, fold = (table[c].to_numpy() for c in ("weight", "value", "fold"))
            row, part = np.arange(len(value)), table["part"].combine_chunks()
            if pa.types.is_list(part.type):
                row, part = np.repeat(row, pc.list_value_length(part).to_numpy()), part.flatten()
            part = part.to_numpy()
            count = np.diff(np.r_[begin, len(value)])
            for k, mu in means.items():
                if mu is None:
                    continue
                s, n = table[f"s{k}"].to_numpy(), table[f"n{k}"].to_numpy()
                fitted = fold != k
                left = (value - mu)[:, None] - (s - mu * n)[:, None] / (np.where(n > 0, n, 1)[:, None] + first)
                share = np.where(fitted, weight, 0)
                rated = np.add.reduceat(share, begin)
                effect = np.add.reduceat(left * share[:, None], begin) / (np.where(rated > 0, rated, 1)[:, None] + second)
                left -= np.repeat(effect, count, axis=0)
                held = ~fitted & (n > 0) & np.repeat(rated > 0, count)
                for column, chosen in enumerate((fitted, held)):
                    if column == 0 and parts == 1:
                        continue    # only later effects need what is left of the fitted rows
                    at = np.flatnonzero(chosen[row])
                    at = at[np.argsort(part[at], kind="stable")]
                    if not len(at):
                        continue
                    found, start = np.unique(part[at], return_index=True)
                    total[k][found, column] += np.diff(np.r_[start, len(at)])
                    place, errors = 2 + column * size, left[row[at]]
                    total[k][found, place:place + size] += np.add.reduceat(errors, start)
                    if column:
                        total[k][found, place + size:] += np.add.reduceat(errors ** 2, start)
        for k, table in total.items():
            found = np.flatnonzero(table[:, :2].any(axis=1))
            values = pa.array(table[found, 2:].ravel())
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(found), k)), pa.array(found), *[pa.array(table[found, i].astype("int64")) for i in (0, 1)],
                pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype="int32") * (3 * size)), values)],
                names=["model", "part", "n_fit", "n_held", "sums"])

    found = together.repartition("user").sortWithinPartitions("user").mapInArrow(
        add_up, "model bigint, part bigint, n_fit bigint, n_held bigint, sums array<double>")
    total = [F.sum(F.col("sums")[i]) for i in range(3 * size)]
    found = found.groupBy("model", "part").agg(
        F.sum("n_fit").alias("n_fit"), F.sum("n_held").alias("n_held"), F.array(*[
            F.struct(F.lit(j).alias("point"), total[j].alias("fit"), total[size + j].alias("held"), total[2 * size + j].alias("squares"))
            for j in range(size)]).alias("points"))
    return ws.write(found, f"{name}_errors") if ws is not None else found


def sweep(train: DataFrame, validation: DataFrame, mu: float, keys: list[str],
          grid, fixed: dict | None = None, target: str = "rating", ws=None,
          name: str = "sweep", packed: bool = False) -> DataFrame:
    """``(lambda, rmse)`` for every penalty of ``grid``.

    ``keys`` are two or more.  Every key uses the swept penalty unless ``fixed``
    pins it to a value.  Each row equals a separate :func:`fit_effects` at that
    penalty, scored on ``validation`` with NULL predictions skipped.  With
    ``packed``, the last key, the third or a later one, is packed text and each
    row equals a fit and score on exploded rows.
    """
    grid, later = [float(v) for v in grid], keys[2:]
    penalties = {key: [float((fixed or {}).get(key, v)) for v in grid] for key in keys}
    weight = F.when(F.col(keys[-1]).isNull(), 1).otherwise(F.size(F.split(F.col(keys[-1]).cast("string"), SEPARATOR, -1))) \
        if packed else F.lit(1)
    rows, held = (df.select(*keys, weight.cast("double").alias("weight"), F.col(target).cast("double").alias("value"),
                            F.lit(fold).cast("bigint").alias("fold")) for fold, df in enumerate((train, validation)))
    rows, parts = rows.unionByName(held), 1
    if later:
        texts = rows.select(*later).distinct()
        if packed:
            texts = texts.select("*", F.col(keys[-1]).alias("_text")) \
                .withColumn(keys[-1], F.explode_outer(F.split(keys[-1], SEPARATOR, -1)))
        levels = global_row_number(texts.select(*later).distinct(), [F.col(k) for k in later], "part")
        levels = levels.select(*later, (F.col("part") - 1).alias("part"))
        if ws is not None:
            levels = ws.write(levels, f"{name}_levels")
        parts, places = levels.count(), levels
        if packed:
            places = attach(texts, levels, later, "part", "part").groupBy(*later[:-1], F.col("_text").alias(keys[-1])).agg(
                F.collect_list(F.col("part").cast("int")).alias("part"))
            if ws is not None:  # a written table has a known size, by which a small one is broadcast
                places = ws.write(places, f"{name}_places")
        rows = attach(rows, places, later, "part", "part")
    else:
        rows = rows.withColumn("part", F.lit(0).cast("bigint"))
    rows = rows.select(F.col(keys[0]).alias("item"), F.col(keys[1]).alias("user"), "part", "weight", "value", "fold")
    found = _fold_errors(rows, {1: mu}, (penalties[keys[0]], penalties[keys[1]]), parts, ws, name)
    left = found.select("part", "n_fit", "n_held", F.inline("points"))
    if later:
        left = left.join(levels, "part")
    for key in later:
        lam = F.element_at(F.array(*[F.lit(v) for v in penalties[key]]), F.col("point") + 1)
        effects = left.where("n_fit > 0").groupBy("point", key).agg(F.sum("fit").alias("s"), F.sum("n_fit").alias("n"))
        b = F.col("b")
        left = attach(left, effects.select("point", key, (F.col("s") / (F.col("n") + lam)).alias("b")), ["point", key], "b", "b") \
            .where("b is not null").select(
                *later, "point", "n_fit", "n_held", (F.col("fit") - F.col("n_fit") * b).alias("fit"),
                (F.col("held") - F.col("n_held") * b).alias("held"),
                (F.col("squares") - 2 * b * F.col("held") + F.col("n_held") * b ** 2).alias("squares"))
    scores = left.groupBy("point").agg(F.sum("squares").alias("squares"), F.sum("n_held").alias("n"))
    points = train.sparkSession.createDataFrame(list(enumerate(grid)), "point int, lambda double")
    return points.join(scores, "point", "left").select("lambda", _root_mean("squares", "n").alias("rmse"))


def _root_mean(squares: str, n: str):
    """Rounding may leave a sum of squares just below zero."""
    return F.sqrt(F.greatest(F.col(squares), F.lit(0.0)) / F.nullif(F.col(n), F.lit(0)))


def cross_validate(rows: DataFrame, grid: list[float], ws, folds: int = 5) -> DataFrame:
    """``(lambda, fold, rmse, n_scored)`` of the movie and user model.

    ``rows`` has userId, movieId, rating and fold (from 1).  Every row serves the
    models of all other folds, and one pass fits and scores them all for the whole
    grid.
    """
    per_fold = {r["fold"]: r for r in rows.groupBy("fold").agg(F.sum("rating").alias("s"), F.count("*").alias("n")).collect()}
    means = {}
    for k in range(1, folds + 1):
        others = [r for fold, r in per_fold.items() if fold != k]
        means[k] = sum(r["s"] for r in others) / sum(r["n"] for r in others) if others else None
    rated = rows.select(F.col("movieId").alias("item"), F.col("userId").alias("user"), F.lit(0).cast("bigint").alias("part"),
                        F.lit(1.0).alias("weight"), F.col("rating").cast("double").alias("value"), F.col("fold").cast("bigint").alias("fold"))
    found = _fold_errors(rated, means, (grid, grid), 1, ws, "fold")
    scores = found.select(F.col("model").alias("fold"), F.col("n_held").alias("n_scored"), F.inline("points"))
    every = rows.sparkSession.createDataFrame(
        [(j, lam, k) for k in means for j, lam in enumerate(grid)], "point int, lambda double, fold bigint")
    return every.join(scores, ["point", "fold"], "left").select(
        "lambda", "fold", _root_mean("squares", "n_scored").alias("rmse"), F.coalesce("n_scored", F.lit(0).cast("bigint")).alias("n_scored"))


def best_penalty(curve: DataFrame) -> tuple[float | None, float | None]:
    """The smallest penalty reaching the lowest RMSE; NULL and NaN scores
    are ignored."""
    rows = (curve.where(F.col("rmse").isNotNull() & ~F.isnan("rmse"))
            .orderBy("rmse", "lambda").limit(1).collect())
    if not rows:
        return None, None
    return rows[0]["lambda"], rows[0]["rmse"]


def penalty_grid(start: float, stop: float, step: float) -> list[float]:
    """Inclusive grid start, start + step, ..., stop computed from integers,
    so 0 to 10 by 0.25 has exactly 41 values."""
    n = int(round((stop - start) / step))
    return [start + i * step for i in range(n + 1)]
