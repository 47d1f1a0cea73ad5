"""Stratified, repeatable holdout and cold-start repair.

The holdout takes, in every rating stratum of n rows, the ceil(p*n) rows that
come first by a seeded MD5 of the row's keys (then by the keys and tie
columns).  A plain ``row_number`` over each stratum would sort a quarter of
the table in one task, so the cut is found in three steps that keep every
task bounded:

1. Count rows per stratum and per hash prefix (partial aggregation: at most
   ``16**PREFIX`` rows per task and stratum) and locate the prefix bucket in
   which each stratum's quota ends.  If that bucket is still large, refine it
   with the next hex digits, scanning only its rows.
2. In the final bucket, count rows per full sort key (copies collapse into
   one row with a multiplicity) and take keys in order until the quota is
   met.  That table has at most ``max_exact_rows`` keys per stratum and is
   broadcast.
3. A key that straddles the quota (at most one per stratum) has its copies
   numbered per input partition; per-partition counts give the offsets, so
   even a key holding a third of the table is never gathered in one task.

Rows that are equal in every sort column are interchangeable, so the result
does not depend on row order or partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flickfit.operators.quantiles import quantiles

PREFIX = 3            # hex digits added per refinement round (4096 buckets)
HASH_DIGITS = 32      # length of an MD5 in hex
BROADCAST_ROWS = 200_000
QUARTILES = [0.0, 0.25, 0.5, 0.75, 1.0]


def valid_ratings(df: DataFrame, target: str = "rating") -> DataFrame:
    """Rows whose target is neither NULL nor NaN; everything else is kept."""
    return df.where(F.col(target).isNotNull() & ~F.isnan(target))


def quartile_breaks(df: DataFrame, target: str = "rating") -> list[float]:
    """The 0, 25, 50, 75 and 100% quantiles of the target (exact)."""
    return quantiles(df, target, QUARTILES)


def stratum_column(target: str, breaks: list[float]) -> Column:
    """Number of distinct interior breaks strictly below the value."""
    interior = sorted(set(breaks))[1:-1]
    expr = F.lit(0)
    for b in interior:
        expr = expr + F.when(F.col(target) > F.lit(b), 1).otherwise(0)
    return expr.cast("bigint")


def holdout_hash(seed, keys) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<key1>:<key2>'`` (NULL keys skipped)."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys]))


@dataclass
class HoldoutPlan:
    """What the cut looks like: breaks, strata sizes and quotas."""
    breaks: list[float]
    sizes: dict[int, int]
    quotas: dict[int, int]


def _quota(n: int, p: Fraction) -> int:
    return -((-n * p.numerator) // p.denominator)


def stratified_holdout(df: DataFrame, target: str = "rating",
                       keys: tuple[str, ...] = ("userId", "movieId"),
                       tie_cols: tuple[str, ...] = ("timestamp",),
                       p: float | str = "0.1", seed=1,
                       max_exact_rows: int = 20_000,
                       breaks: list[float] | None = None) -> DataFrame:
    """Add ``stratum`` and ``held_out`` to every row of ``df``.

    ``df`` must already hold only valid targets (see :func:`valid_ratings`).
    ``p`` is read as a decimal, so ceil(0.1 * 70) is 7 and ceil(0.1 * 71) 8.
    """
    spark = df.sparkSession
    frac = Fraction(str(p))
    if breaks is None:
        breaks = quartile_breaks(df, target)
    order_cols = list(keys) + list(tie_cols) + [target]
    keyed = (df.withColumn("stratum", stratum_column(target, breaks))
             .withColumn("_h", holdout_hash(seed, keys)))
    keyed = keyed.withColumn("_key", _null_free_key("_h", order_cols, keyed))

    sizes: dict[int, int] = {}
    need: dict[int, int] = {}
    prefix: dict[int, str] = {}
    final: dict[int, tuple[str, int, int]] = {}   # stratum -> (prefix, rows needed, bucket rows)

    # 1. narrow each stratum's cut to one hash-prefix bucket; the first
    #    round's histogram also gives the stratum sizes
    pending = None
    length = 0
    while pending is None or pending:
        length += PREFIX
        scope = keyed
        if pending is not None:
            cond = None
            for s in pending:
                c = (F.col("stratum") == s) & (F.substring("_h", 1, len(prefix[s])) == prefix[s])
                cond = c if cond is None else (cond | c)
            scope = keyed.where(cond)
        # at most strata x 16**length buckets: a bounded table
        hist = (scope.groupBy("stratum", F.substring("_h", 1, length).alias("bucket"))
                .agg(F.count(F.lit(1)).alias("count")).collect())
        per_stratum: dict[int, list] = {}
        for row in hist:
            per_stratum.setdefault(row["stratum"], []).append((row["bucket"], row["count"]))
        if pending is None:
            sizes = {st: sum(c for _, c in rows) for st, rows in per_stratum.items()}
            need = {st: _quota(n, frac) for st, n in sizes.items()}
            prefix = {st: "" for st in sizes}
            pending = {st for st in sizes if need[st] > 0}
            if not pending:
                break
        bounds = _boundaries(per_stratum, need, pending)
        nxt = set()
        for st, (bucket, before, cnt) in bounds.items():
            need[st] -= before
            prefix[st] = bucket
            if cnt <= max_exact_rows or len(bucket) + PREFIX > HASH_DIGITS:
                final[st] = (bucket, need[st], cnt)
            else:
                nxt.add(st)
        pending = nxt

    if not final:
        return (keyed.withColumn("held_out", F.lit(False))
                .drop("_h", "_key"))

    # 2. inside the final buckets, take whole keys in order
    edge_cond = None
    for s, (bucket, _, _) in final.items():
        c = (F.col("stratum") == s) & (F.substring("_h", 1, len(bucket)) == bucket)
        edge_cond = c if edge_cond is None else (edge_cond | c)
    quota_rows = spark.createDataFrame(
        [(int(s), int(n)) for s, (_, n, _) in final.items()], "stratum long, _need long")
    w = (Window.partitionBy("stratum").orderBy("_key")
         .rowsBetween(Window.unboundedPreceding, -1))
    decided = (keyed.where(edge_cond).groupBy("stratum", "_key").agg(F.count("*").alias("_m"))
               .join(F.broadcast(quota_rows), "stratum")
               .withColumn("_before", F.coalesce(F.sum("_m").over(w), F.lit(0)))
               .withColumn("_take", F.greatest(F.lit(0), F.least("_m", F.col("_need") - F.col("_before"))))
               .select("stratum", "_key", "_m", "_take"))
    # at most one row per key of the final buckets, whose sizes are known;
    # written, because it is read twice (straddle test and the final flags)
    decided = decided.checkpoint()
    has_straddle = decided.where((F.col("_take") > 0) & (F.col("_take") < F.col("_m"))).limit(1).count() > 0
    if sum(cnt for _, _, cnt in final.values()) <= BROADCAST_ROWS:
        decided = F.broadcast(decided)

    cut = spark.createDataFrame(
        [(int(s), b, len(b)) for s, (b, _, _) in final.items()],
        "stratum long, _cut string, _len int")
    flagged = keyed.join(F.broadcast(cut), "stratum", "left")
    pre = F.expr("substring(_h, 1, _len)")
    flagged = flagged.withColumn(
        "_side", F.when(F.col("_cut").isNull(), F.lit(1))
        .when(pre < F.col("_cut"), F.lit(-1))
        .when(pre > F.col("_cut"), F.lit(1))
        .otherwise(F.lit(0)))
    flagged = flagged.join(decided, ["stratum", "_key"], "left")
    straddle = (F.col("_side") == 0) & (F.col("_take") > 0) & (F.col("_take") < F.col("_m"))
    held = (F.when(F.col("_side") < 0, F.lit(True))
            .when(F.col("_side") > 0, F.lit(False))
            .otherwise(F.col("_take") == F.col("_m")))
    plain = (flagged.where(~straddle | straddle.isNull())
             .withColumn("held_out", held))
    cols = df.columns + ["stratum", "held_out"]
    if not has_straddle:
        return plain.select(*cols)

    # 3. number the copies of a straddling key without gathering them; they are
    #    written first, so a repeated task cannot move a copy to another partition
    split = flagged.where(straddle).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local_w = Window.partitionBy("stratum", "_pid").orderBy(*[F.col(c) for c in df.columns])
    numbered = split.withColumn("_local", F.row_number().over(local_w))
    per_part = split.groupBy("stratum", "_pid").agg(F.count("*").alias("_c"))
    off_w = (Window.partitionBy("stratum").orderBy("_pid")
             .rowsBetween(Window.unboundedPreceding, -1))
    per_part = per_part.withColumn("_off", F.coalesce(F.sum("_c").over(off_w), F.lit(0)))
    numbered = (numbered.join(F.broadcast(per_part.select("stratum", "_pid", "_off")),
                              ["stratum", "_pid"])
                .withColumn("held_out", (F.col("_off") + F.col("_local")) <= F.col("_take")))
    return plain.select(*cols).unionByName(numbered.select(*cols))


def _null_free_key(hash_col: str, order_cols: list[str], df: DataFrame) -> Column:
    types = dict(df.dtypes)
    fields = [F.col(hash_col).alias("h")]
    for i, c in enumerate(order_cols):
        zero = F.lit(0.0) if types[c] in ("double", "float") else F.lit(0).cast(types[c])
        if types[c] == "string":
            zero = F.lit("")
        fields.append(F.col(c).isNotNull().alias(f"p{i}"))
        fields.append(F.coalesce(F.col(c), zero).alias(f"v{i}"))
    return F.struct(*fields)


def _boundaries(per_stratum: dict, need: dict, pending: set) -> dict:
    """For each stratum: the bucket where its quota ends, rows before it and
    rows in it."""
    out = {}
    for st in pending:
        before = 0
        for bucket, count in sorted(per_stratum.get(st, [])):
            if before + count >= need[st]:
                out[st] = (bucket, before, count)
                break
            before += count
    return out


def cold_start_repair(rows: DataFrame, keys: tuple[str, ...] = ("movieId", "userId"),
                      flag: str = "held_out") -> DataFrame:
    """Add ``warm``: held-out rows whose every key value also occurs among the
    rows not held out (NULL matching NULL).  Rows not held out get NULL.

    Only distinct key values of the kept rows are shuffled (map-side
    distinct), and only held-out rows are joined to them.
    """
    kept = rows.where(~F.col(flag))
    held = rows.where(F.col(flag))
    for i, k in enumerate(keys):
        seen = kept.select(F.col(k).alias(f"_k{i}")).distinct().withColumn(f"_s{i}", F.lit(True))
        held = held.join(seen, held[k].eqNullSafe(seen[f"_k{i}"]), "left").drop(f"_k{i}")
    warm = F.lit(True)
    for i in range(len(keys)):
        warm = warm & F.coalesce(F.col(f"_s{i}"), F.lit(False))
    held = held.withColumn("warm", warm).drop(*[f"_s{i}" for i in range(len(keys))])
    return kept.withColumn("warm", F.lit(None).cast("boolean")).unionByName(held)
