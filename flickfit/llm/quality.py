"""Quality rules whose thresholds follow the data.

Every text gets a few counts.  Texts that fail two base rules go at once; of
the others, each language and source has its own limits, read from quantile
sketches of its texts, so that no fixed cut-off fits one source and ruins the
next.  Sketches merge, so a group of any size is summarised in parallel, and a
group of few texts takes the limits of its language or, failing that, of all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flickfit.plans.workspace import Workspace

SPACE = r"[\x20\x09-\x0D]+"
#: Signals that mark poor text when high, each with the share of its group's
#: texts that are taken as usual.  Repeated lines and phrases also occur in good
#: texts now and then, so their usual range reaches further.
SIGNALS = {"symbol_share": 0.75, "duplicate_line_share": 0.99, "repeat_word_share": 0.99}
#: Texts that a group needs for limits of its own.
ENOUGH = 30
ACCURACY = 1000


def _repeated_words(words: Column, window: int = 3) -> Column:
    """Words that lie in a run of ``window`` words found twice or more.

    Each window becomes one number, its hash above and its place below, so
    sorting brings equal windows together; neighbours are then compared word
    by word, and the places of equal ones counted without their overlap.
    """
    n = F.size(words)
    bits = F.length(F.bin(n))
    places = F.sequence(F.lit(0), n - window)
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1
    coded = F.sort_array(F.transform(places, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)])
                                     .bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("bigint"))))

    def same(a: Column, b: Column) -> Column:
        i, j = (x.bitwiseAND(mask).cast("int") for x in (a, b))
        equal = a.bitwiseXOR(b) <= mask
        equal &= a.bitwiseXOR(b) >= 0
        for k in range(window):
            equal &= F.get(words, i + k) == F.get(words, j + k)
        return equal

    def repeated(codes: Column) -> Column:
        found = F.filter(codes, lambda x, i: F.when(i > 0, same(x, F.get(codes, i - 1))).otherwise(False)
                         | F.coalesce(same(x, F.get(codes, i + 1)), F.lit(False)))
        return F.sort_array(F.transform(found, lambda x: x.bitwiseAND(mask).cast("int")))

    def covered(starts: Column) -> Column:
        return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda s, i: F.struct(
            (s.n + i + window - F.greatest(i, s.end)).alias("n"), (i + window).alias("end")), lambda s: s.n)

    # one-element arrays name a value that is used more than once
    codes = F.transform(F.array(coded), repeated)
    return F.when(n >= window, F.transform(codes, covered)[0]).otherwise(0).cast("bigint")


def measure(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` and the counts of each text: n_words, word_chars
    (characters in words), n_symbols (``#*$%&|<>``), n_lines (lines with a
    word), n_dup_lines (those equal to an earlier one) and n_repeat_words
    (words in runs of three that the text holds twice or more)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    parts = docs.select(*(keep or docs.columns), text.alias("__text"), words.alias("__words"), lines.alias("__lines"))
    return parts.select(
        *(keep or docs.columns), F.size("__words").cast("bigint").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("__text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.size("__lines").cast("bigint").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(F.col("__words")).alias("n_repeat_words"))


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _limits(measured: DataFrame, names: list[str], spread: float, enough: int) -> DataFrame:
    """Limits of each group of ``measured`` (the columns ``names``): those of
    the longest prefix of its names that ``enough`` texts share, or of all."""
    sketches = measured.rollup(*names).agg(F.grouping_id().alias("level"), F.count("*").alias("texts"), *[
        F.percentile_approx(s, [0.5, usual], ACCURACY).alias(s) for s, usual in SIGNALS.items()])
    limit = F.struct(*[(F.col(s)[0] + spread * (F.col(s)[1] - F.col(s)[0])).alias(s) for s in SIGNALS])
    sketches = Workspace(measured.sparkSession).write(
        sketches.select(*names, "level", "texts", limit.alias("limit")), "quality_limits")
    found = sketches.where("level = 0").select(*names, F.when(F.col("texts") >= enough, F.col("limit")).alias("limit"))
    for k in range(len(names) - 1, 0, -1):
        wider = sketches.where((F.col("level") == (1 << len(names) - k) - 1) & (F.col("texts") >= enough)).select(
            *[F.col(n).alias(f"{n}_wider") for n in names[:k]], F.col("limit").alias("wider"))
        same = [F.col(n).eqNullSafe(F.col(f"{n}_wider")) for n in names[:k]]
        found = found.join(wider, reduce(Column.__and__, same), "left").select(*names, F.coalesce("limit", "wider").alias("limit"))
    whole = sketches.where(F.col("level") == (1 << len(names)) - 1).select("limit.*").first()
    if whole is None:
        return found
    return found.withColumn("limit", F.coalesce("limit", F.struct(*[F.lit(whole[s]).alias(s) for s in SIGNALS])))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          groups: tuple[str, ...] = ("lang", "source"), spread: float = 4.0, enough: int = ENOUGH) -> DataFrame:
    """Decide for each text whether to keep it.

    A text fails the base rules if it has under 50 words or if over half of
    them lie in repeated runs.  Any other is kept unless one of its SIGNALS
    exceeds the median of its group by more than ``spread`` times the distance
    from the median to the end of the usual range.  A group of fewer than
    ``enough`` such texts is judged by the limits of the group that shares all
    but its last name, and so on to those of all texts.  A null text has no
    words; null group values form groups of their own.  Returns id_col, the
    counts of ``measure``, base_failed and kept.
    """
    names = [f"__group{k}" for k in range(len(groups))]
    rows = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__source_text"),
                       *[F.col(g).alias(n) for g, n in zip(groups, names)])
    measured = measure(rows, "__source_text", ["__id", *names])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = Workspace(docs.sparkSession).write(
        measured.select("*", failed.alias("base_failed"), _share("n_symbols", "word_chars").alias("symbol_share"),
                        _share("n_dup_lines", "n_lines").alias("duplicate_line_share"),
                        _share("n_repeat_words", "n_words").alias("repeat_word_share")), "quality_counts")
    limits = _limits(measured.where("not base_failed"), names, spread, enough).select(
        *[F.col(n).alias(f"{n}_limit") for n in names], "limit")
    same = reduce(Column.__and__, [F.col(n).eqNullSafe(F.col(f"{n}_limit")) for n in names])
    poor = reduce(Column.__or__, [F.coalesce(F.col(s) > F.col("limit")[s], F.lit(False)) for s in SIGNALS])
    return measured.join(limits, same, "left").select(
        F.col("__id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & ~poor).alias("kept"))
