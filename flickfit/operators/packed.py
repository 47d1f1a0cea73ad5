"""Effect models on ratings with packed genres.

The model of movie, user, release-year and genre effects is defined on
genre-exploded rows.  Up to the genre effect, all genre rows of a rating have
the same residual, so a rating with k genres simply counts k times; for the
year and genre effects, residuals are summed per year and genre text and only
that small table is exploded.  The effects equal those fitted on exploded rows.

``by`` names columns that separate models: one model is fitted for each of
their values, all in the same passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = r"\|"


def attach(rows: DataFrame, table: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """Left-join ``column`` of ``table`` as ``name``, NULL keys matching NULL."""
    dim = table.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], F.col(column).alias(name))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)])
    return rows.join(dim, same, "left").drop(*[f"_key{i}" for i in range(len(keys))])


def fit_packed(rows: DataFrame, mu: Column, penalty: float, ws, name: str,
               by: Sequence[str] = (), target: str = "rating") -> dict[str, DataFrame]:
    """Tables ``(*by, key, effect, n)`` for movieId, userId, year and genres,
    fitted in that order and written."""
    lam = F.lit(float(penalty))
    weight = F.when(F.col("genres").isNull(), 1).otherwise(F.size(F.split("genres", SEPARATOR, -1)))
    rows = rows.select(*by, "movieId", "userId", "year", "genres", weight.alias("_w"), (F.col(target) - mu).alias("_left"))
    tables = {}
    for key in ("movieId", "userId"):
        sums = rows.groupBy(*by, key).agg(F.sum(F.col("_w") * F.col("_left")).alias("_s"), F.sum("_w").alias("n"))
        tables[key] = ws.write(sums.select(*by, key, (F.col("_s") / (F.col("n") + lam)).alias("effect"), "n"),
                               f"{name}_{key}")
        rows = attach(rows, tables[key], [*by, key], "effect", "_b") \
            .withColumn("_left", F.col("_left") - F.col("_b")).drop("_b")
    # written, so that the ratings meet their users once for both later effects
    texts = ws.write(rows.groupBy(*by, "year", "genres").agg(F.sum("_left").alias("_s"), F.count("*").alias("_n")), f"{name}_left")
    rows = texts.withColumn("genres", F.explode_outer(F.split("genres", SEPARATOR, -1)))
    for key in ("year", "genres"):
        sums = rows.groupBy(*by, key).agg(F.sum("_s").alias("_s"), F.sum("_n").alias("n"))
        tables[key] = ws.write(sums.select(*by, key, (F.col("_s") / (F.col("n") + lam)).alias("effect"), "n"),
                               f"{name}_{key}")
        rows = attach(rows, tables[key], [*by, key], "effect", "_b") \
            .withColumn("_s", F.col("_s") - F.col("_n") * F.col("_b")).drop("_b")
    return tables


def predict_packed(rows: DataFrame, tables: dict[str, DataFrame], mu: Column,
                   by: Sequence[str] = (), name: str = "pred") -> DataFrame:
    """Add ``name``: the mean over a row's genres of ``mu`` plus the effects
    in ``tables``; NULL if any of them is missing."""
    texts = rows.select(*by, F.col("genres").alias("_text")).distinct()
    pieces = texts.select("*", F.explode_outer(F.split("_text", SEPARATOR, -1)).alias("genres"))
    pieces = attach(pieces, tables["genres"], [*by, "genres"], "effect", "_b")
    means = pieces.groupBy(*by, F.col("_text").alias("genres")).agg(
        F.when(F.count("_b") == F.count("*"), F.avg("_b")).alias("effect"))
    total = mu
    for key, table in {**tables, "genres": means}.items():
        rows = attach(rows, table, [*by, key], "effect", f"_effect_{key}")
        total = total + F.col(f"_effect_{key}")
    return rows.withColumn(name, total).drop(*[f"_effect_{key}" for key in tables])
