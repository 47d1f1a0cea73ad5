"""Column profiles and distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flickfit.operators.quantiles import column_quantiles

NUMERIC = ("bigint", "int", "double", "float", "smallint", "tinyint")
SUMMARY_SCHEMA = ("column_name string, n bigint, n_missing bigint, min double, q1 double, "
                  "median double, mean double, q3 double, max double")
APPROX_ACCURACY = 10_000


def _summary(df: DataFrame, quartiles: dict) -> DataFrame:
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__miss"))
        if types[c] in NUMERIC:
            v = F.col(c).cast("double")
            aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
                     F.avg(v).alias(f"{c}__mean")]
        if quartiles.get(c) is not None and not isinstance(quartiles[c], (list, tuple)):
            aggs.append(quartiles[c].alias(f"{c}__q"))
    row = df.agg(*aggs)
    structs = []
    none = F.lit(None).cast("double")
    for c in df.columns:
        numeric = types[c] in NUMERIC
        q = quartiles.get(c)
        if isinstance(q, (list, tuple)):
            q1, med, q3 = [F.lit(v).cast("double") for v in q]
        elif q is not None:
            q1, med, q3 = [F.col(f"{c}__q")[i] for i in range(3)]
        else:
            q1 = med = q3 = none
        structs.append(F.struct(
            F.lit(c).alias("column_name"), F.col("_n").alias("n"),
            F.col(f"{c}__miss").alias("n_missing"),
            (F.col(f"{c}__min") if numeric else none).alias("min"),
            q1.alias("q1"), med.alias("median"),
            (F.col(f"{c}__mean") if numeric else none).alias("mean"),
            q3.alias("q3"),
            (F.col(f"{c}__max") if numeric else none).alias("max")))
    return row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def column_summary(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, and for numeric columns min, exact
    interpolated quartiles, mean and max (NULL for text columns).  All
    columns share each scan of the table."""
    numeric = [c for c, kind in df.dtypes if kind in NUMERIC]
    return _summary(df, column_quantiles(df, numeric, [0.25, 0.5, 0.75]))


def approx_column_summary(df: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As :func:`column_summary` in one pass, with quartiles from
    ``percentile_approx`` (rank error at most 1/accuracy of the rows)."""
    types = dict(df.dtypes)
    q = {c: F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy)
         for c in df.columns if types[c] in NUMERIC}
    return _summary(df, q)


def distinct_counts(df: DataFrame, columns: dict) -> DataFrame:
    """Exact distinct counts, a NULL counting as one more value when present.
    ``columns`` maps output names to input columns."""
    aggs = []
    for out, c in columns.items():
        aggs.append((F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))).cast("bigint").alias(out))
    return df.agg(*aggs)


def approx_distinct_counts(df: DataFrame, columns: dict, rsd: float = 0.0075) -> DataFrame:
    """HyperLogLog++ distinct estimates (relative standard deviation
    ``rsd``), a NULL counting as one more value when present."""
    aggs = []
    for out, c in columns.items():
        aggs.append((F.approx_count_distinct(c, rsd) + F.max(F.col(c).isNull().cast("int")))
                    .cast("double").alias(out))
    return df.agg(*aggs)
