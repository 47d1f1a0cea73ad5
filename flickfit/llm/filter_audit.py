"""How quality filters interact when they run one after another.

Each document gets the set of filters that it fails, as bits.  Everything an
audit asks of any order of the filters follows from the number of documents
with each set, so all orders are compared after one pass over the texts.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flickfit.plans.workspace import Workspace

#: The filters: too short, repetitive, shouting, symbols, copy of an earlier text.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
SYMBOLS = b"#$%&*|"
CAPITALS = bytes(range(65, 91))
CONTINUATION = bytes(range(0x80, 0xC0))


def failures(text: bytes) -> int:
    """Bits of the filters A to D that a UTF-8 text fails: A under 200 words,
    B under half of the words distinct, C over three capitals A-Z in a hundred
    characters, D any of ``#$%&*|``."""
    words = text.split()
    n = len(words)
    capitals = len(text) - len(text.translate(None, CAPITALS))
    characters = len(text.translate(None, CONTINUATION))
    return ((n < 200) | (100 * len(set(words)) < 50 * n) << 1 | (100 * capitals > 3 * characters) << 2
            | any(s in text for s in SYMBOLS) << 3)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [failures(t) for t in batch.column(3).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.int32())], ["id", "part", "hash", "failed"])


def earlier_copies(texts: DataFrame) -> DataFrame:
    """Rows (id, part, hash) whose text also stands in a row with a smaller id.

    ``texts`` has (id, part, hash, text), ``hash`` being one of the text.  Only
    rows that share their hash are compared, each with the least id of its
    exact text, so a group of copies costs as many comparisons as it has rows.
    """
    work = Workspace(texts.sparkSession)
    shared = work.write(texts.groupBy("hash").agg(F.count("*").alias("rows")).where("rows > 1").select("hash"), "shared_hashes")
    alike = work.write(texts.join(shared, "hash"), "texts_alike")
    first = work.write(alike.groupBy("hash", "text").agg(F.min("id").alias("first")), "first_of_text")
    other = first.select(F.col("hash").alias("h"), F.col("text").alias("t"), "first")
    same = (F.col("hash") == F.col("h")) & (F.col("text") == F.col("t")) & (F.col("first") < F.col("id"))
    return alike.join(other, same, "left_semi").select("id", "part", "hash")


def failure_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """(id, part, failed, rows): which filters the documents fail, as bits.

    A null text is empty, a null part the empty string.  Rows equal in all of
    id, part and text are one row with their number in ``rows``; rows that
    share an id are no copies of each other, and a null id is never smaller or
    larger than another.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                        F.xxhash64(text).alias("hash"), text.alias("text"))
    own = texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        _measure, "id bigint, part string, hash bigint, failed int").withColumn("rows", F.lit(1))
    copies = earlier_copies(texts).select("*", F.lit(COPY).alias("failed"), F.lit(0).alias("rows"))
    return own.unionByName(copies).groupBy("id", "part", "hash").agg(
        F.bit_or("failed").alias("failed"), F.sum("rows").alias("rows")).drop("hash")


def compare_orders(sets: DataFrame, filters: str, counts: dict[str, str]) -> DataFrame:
    """All orders of the filters, step by step, for each part.

    ``sets`` has (part, failed, rows) and further numbers of rows; ``counts``
    names, for such a column, the output column with those of them that a step
    removes.  With n filters a part has n! * n rows, so n should stay small.
    Returns part, filter_order, step, kept, removed, redundant, unique_fails,
    the columns of ``counts`` and shapley (see ``audit_filters``).
    """
    orders = F.array(*[F.lit("".join(p)) for p in itertools.permutations(filters)])
    steps = sets.select("*", F.explode(orders).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))

    def fails(letters: Column) -> Column:
        """Number of these filters that the set holds."""
        return sum((F.contains(letters, F.lit(f)) & (F.getbit("failed", F.lit(k)) == 1)).cast("int")
                   for k, f in enumerate(filters))

    steps = steps.select("*", fails(F.substring("filter_order", F.col("step"), F.lit(1))).alias("here"),
                         fails(F.substring("filter_order", F.lit(1), F.col("step") - 1)).alias("before"))
    here, before = F.col("here") == 1, F.col("before") > 0
    number = lambda kind, rows="rows": F.sum(F.when(kind, F.col(rows)).otherwise(0))
    share = F.lit(math.factorial(len(filters))) / F.greatest(F.bit_count("failed"), F.lit(1))
    return steps.groupBy("part", "filter_order", "step").agg(
        number(~here & ~before).alias("kept"), number(here & ~before).alias("removed"),
        number(here & before).alias("redundant"), number(here & (F.bit_count("failed") == 1)).alias("unique_fails"),
        *[number(here & ~before, c).alias(out) for c, out in counts.items()],
        F.sum(F.when(here, F.col("rows") * share.cast("bigint")).otherwise(0)).alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the filters on ``docs`` (doc_id, text, lang) in every order.

    One row for each language, order of the five filters and step.  Its counts
    are the documents kept after the step, removed by it, redundant (failing
    its filter but removed earlier), unique_fails (failing only its filter),
    good_lost and toxic_lost (removed by it though good, or as toxic, by
    ``labels``: doc_id, quality, toxic) and shapley: what its filter removes,
    summed over all orders.  An empty table gives no rows.
    """
    marks = labels.groupBy(F.col("doc_id").cast("bigint").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    sets = failure_sets(docs).join(marks, "id", "left").groupBy("part", "failed").agg(
        F.sum("rows").alias("rows"), *[F.sum(F.col("rows") * F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")])
    sets = Workspace(docs.sparkSession).write(sets, "failure_sets")
    return compare_orders(sets, FILTERS, {"good": "good_lost", "toxic": "toxic_lost"})
