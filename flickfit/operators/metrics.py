"""Scoring predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def squared_error(target: str, pred: str) -> Column:
    return F.pow(F.col(target) - F.col(pred), 2)


def rmse(df: DataFrame, target: str = "rating", pred: str = "pred") -> DataFrame:
    """One row: root mean squared error over rows with a prediction, and
    ``n_scored``, the number of those rows.  Rows whose prediction is NULL
    (an unseen level) are skipped, as the label stays beside its prediction."""
    return df.agg(F.sqrt(F.avg(squared_error(target, pred))).alias("rmse"),
                  F.count(pred).alias("n_scored"))
