"""Equal-width histograms with bins centred on multiples of the width.

With B bins over values x: w = (max - min)/(B - 1), or 0.1 when all values
agree; bin k is centred on k*w and holds ((k - 0.5)w, (k + 0.5)w], and the
lowest bin also holds its lower edge.  Every bin from the lowest to the one
holding the maximum is returned, empty ones with n = 0.  Only the minimum
and maximum reach the driver; the counting is one partial aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def histogram(df: DataFrame, column: str, bins: int, log10: bool = False) -> DataFrame:
    spark = df.sparkSession
    x = F.log10(F.col(column)) if log10 else F.col(column).cast("double")
    values = df.select(x.alias("x")).where(F.col("x").isNotNull())
    lo, hi = values.agg(F.min("x"), F.max("x")).first()
    schema = "bin bigint, lower double, upper double, n bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    w = (hi - lo) / (bins - 1) if bins > 1 else 0.0
    if w == 0:
        w = 0.1
    k0 = math.floor(lo / w + 0.5)
    k_max = max(math.ceil(hi / w - 0.5), k0)
    k = F.greatest(F.ceil(F.col("x") / F.lit(w) - F.lit(0.5)), F.lit(k0)).cast("bigint")
    counts = values.groupBy(k.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spine = spark.range(k0, k_max + 1).withColumnRenamed("id", "bin")
    return (spine.join(F.broadcast(counts), "bin", "left")
            .select("bin",
                    ((F.col("bin") - F.lit(0.5)) * F.lit(w)).alias("lower"),
                    ((F.col("bin") + F.lit(0.5)) * F.lit(w)).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))
