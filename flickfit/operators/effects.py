"""Additive effect models: mu plus one shrunken mean residual per key.

For keys k1, k2, ... taken in order, the effect of level v of key k is

    b_k(v) = sum over rows with k = v of (rating - mu - earlier effects) / (n_k(v) + L_k)

A penalty of 0 gives plain mean residuals.  A NULL key value is a level of
its own, so lookups use null-safe equality.  Fitting is one pass: one
grouped aggregate per key (partially aggregated on every task) and one
lookup join per earlier key.  Written effect tables cut the lineage, so each
step's plan starts from Parquet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(rows: DataFrame, table: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Left-join ``columns`` of ``table`` to ``rows`` on ``key``, NULL matching NULL.

    Written effect tables have a known size, by which Spark broadcasts the
    small ones and shuffles for the others; nothing is hinted."""
    dim = table.select(F.col(key).alias("_lk"), *columns)
    return rows.join(dim, rows[key].eqNullSafe(dim["_lk"]), "left").drop("_lk")


def effect_table(rows: DataFrame, key: str, residual: Column, penalty: float) -> DataFrame:
    """``(key, effect, n)``: the shrunken residual sum per level of ``key``."""
    agg = rows.groupBy(key).agg(F.sum(residual).alias("_s"), F.count(F.lit(1)).alias("n"))
    return agg.select(key, (F.col("_s") / (F.col("n") + F.lit(float(penalty)))).alias("effect"), "n")


@dataclass
class EffectModel:
    """The intercept and one effect table per key, in fitting order."""
    mu: float
    keys: list[str]
    penalties: list[float]
    tables: list[DataFrame]

    def table(self, key: str) -> DataFrame:
        return self.tables[self.keys.index(key)]

    def predict(self, rows: DataFrame, name: str = "pred") -> DataFrame:
        """Add ``name`` = mu + each key's effect; NULL if any level is unknown."""
        pred = F.lit(self.mu)
        out = rows
        for i, (key, table) in enumerate(zip(self.keys, self.tables)):
            col = f"_b{i}"
            out = lookup(out, table.withColumnRenamed("effect", col), key, [col])
            pred = pred + F.col(col)
        return out.withColumn(name, pred).drop(*[f"_b{i}" for i in range(len(self.keys))])


def fit_effects(rows: DataFrame, keys: list[str], penalties, mu: float,
                target: str = "rating", ws=None, name: str = "effects") -> EffectModel:
    """Fit effects for ``keys`` in order (one penalty per key, or one for all)."""
    if isinstance(penalties, (int, float)):
        penalties = [float(penalties)] * len(keys)
    cur = rows.select(*dict.fromkeys(keys + [target]))
    residual = F.col(target) - F.lit(mu)
    tables = []
    for i, (key, lam) in enumerate(zip(keys, penalties)):
        table = effect_table(cur, key, residual, lam)
        if ws is not None:
            table = ws.write(table, f"{name}_{key}")
        tables.append(table)
        if i + 1 < len(keys):
            col = f"_b{i}"
            cur = lookup(cur, table.withColumnRenamed("effect", col), key, [col])
            residual = residual - F.col(col)
    return EffectModel(mu, list(keys), list(penalties), tables)


def constant_model(mu: float) -> EffectModel:
    """The mean-only model."""
    return EffectModel(mu, [], [], [])
