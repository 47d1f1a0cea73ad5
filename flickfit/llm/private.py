"""Pseudonyms for personal data in texts, with built-in functions only.

Numbers keep their format: the digits of phone, card and social security
numbers, the address space of IPv4 and the days of the calendar are permuted
by a keyed Feistel network.  The permutation is one-to-one, so equal values
stay equal across documents and different ones stay different, and only the
key leads back.  Mail addresses and secrets become keyed digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: What each kind looks like; dates and card numbers are validated besides.
KINDS = {
    "email": r"[\p{L}\p{N}_.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": rf"(?<!\d\.){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)",
    "date": r"\d{4}-\d\d-\d\d(?![\d-])",
    "ssn": r"\d{3}-\d\d-\d{4}(?![\d-])",
    "card": r"(?:\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19})(?!\d)",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[.-])\d{3,4}[ .-]\d{3,4}(?!\d)"
             r"|\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    "secret": r"(?=[A-Za-z_-]*\d)(?=[\d_-]*[A-Za-z])[A-Za-z0-9_-]{20,}+",
}
ANY = r"(?<![\p{L}\p{N}_.%+-])(?:" + "|".join(KINDS.values()).replace(r"([ -])", "[ -]").replace(r"\1", "[ -]") + ")"
#: 400 years of the Gregorian calendar have 189 * 773 days.
FIRST_DAY, DAYS = "1700-01-01", (189, 773)


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)


def feistel(left: Column, right: Column, a: Column, b: Column, key: str) -> Column:
    """Keyed permutation of the pairs (left < a, right < b), as a struct."""
    def turn(state: Column, i: Column) -> Column:
        def noise(x: Column) -> Column:
            return F.conv(F.left(_digest(key, i, x), F.lit(14)), 16, 10).cast("bigint")
        return F.when(i % 2 == 0, F.struct(((state.l + noise(state.r)) % a).alias("l"), state.r.alias("r"))) \
            .otherwise(F.struct(state.l.alias("l"), ((state.r + noise(state.l)) % b).alias("r")))

    start = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permute_digits(digits: Column, key: str) -> Column:
    """Another number of as many digits (2 to 36), one-to-one for each length."""
    n = F.length(digits)
    half = (n / 2).cast("int")
    power = lambda k: F.rpad(F.lit("1"), k + 1, "0").cast("bigint")
    pair = feistel(F.left(digits, half), F.substring(digits, half + 1, n), power(half), power(n - half), key)
    return F.transform(F.array(pair), lambda p: F.concat(
        F.lpad(p.l.cast("string"), half, "0"), F.lpad(p.r.cast("string"), n - half, "0")))[0]


def luhn_sum(digits: Column) -> Column:
    """Sum of the digits, every second one from the end doubled."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 1, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _refill(pattern: Column, digits: Column) -> Column:
    """``pattern`` with its digits replaced by ``digits``, in order."""
    def step(state: Column, char: Column) -> Column:
        is_digit = char.rlike("[0-9]")
        return F.struct(
            F.concat(state.out, F.when(is_digit, F.substring(digits, state.k, F.lit(1))).otherwise(char)).alias("out"),
            (state.k + is_digit.cast("int")).alias("k"))
    return F.aggregate(F.split(pattern, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("k")), step, lambda s: s.out)


def _pseudonym(found: Column, key: str) -> Column:
    """The replacement of one match, itself where its validation fails."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    is_a = lambda kind: found.rlike(rf"\A(?:{KINDS[kind]})\z")
    body = F.left(digits, F.length(digits) - 1)
    valid_card = luhn_sum(digits) % 10 == 0
    card = F.transform(F.array(permute_digits(body, key)), lambda d: F.concat(
        d, ((10 - luhn_sum(F.concat(d, F.lit("0"))) % 10) % 10).cast("string")))[0]
    octets = F.split(found, "\\.")
    high, low = (octets[k].cast("int") * 256 + octets[k + 1].cast("int") for k in (0, 2))
    address = F.transform(F.array(feistel(high, low, F.lit(65536), F.lit(65536), key)), lambda p: F.concat_ws(
        ".", *[part.cast("string") for x in (p.l, p.r) for part in (F.floor(x / 256), x % 256)]))[0]
    day = F.datediff(F.try_to_timestamp(found, F.lit("yyyy-MM-dd")).cast("date"), F.lit(FIRST_DAY).cast("date"))
    a, b = DAYS
    date = F.transform(F.array(feistel(F.floor(day / b), day % b, F.lit(a), F.lit(b), key)), lambda p: F.date_format(
        F.date_add(F.lit(FIRST_DAY).cast("date"), (p.l * b + p.r).cast("int")), "yyyy-MM-dd"))[0]
    secret = F.left(F.concat(*[_digest(key, found, F.lit(k)) for k in range(4)]), F.length(found))
    return (F.when(is_a("email"), F.concat(F.lit("u"), F.left(_digest(key, F.lower(found)), F.lit(12)), F.lit("@example.invalid")))
            .when(is_a("ip"), address)
            .when(is_a("date"), F.when(day.between(0, a * b - 1), date).otherwise(found))
            .when(is_a("card"), F.when(valid_card, _refill(found, card)).otherwise(found))
            .when(is_a("ssn") | is_a("phone"), _refill(found, permute_digits(digits, key)))
            .otherwise(F.when(F.length(found) <= 256, secret).otherwise(_digest(key, found))))


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """Replace mail and IPv4 addresses, phone, card and social security
    numbers, dates (ISO form, 1700 to 2099) and long tokens of letters and
    digits in ``text_col``.

    Card numbers need a valid check digit and get one; dates must exist.
    What fails its validation stays as it is, as do null and empty texts and
    all other columns.  ``count_col`` names a column to hold the number of
    replaced values (null for a null text).
    """
    own = "__private"
    while own in docs.columns:
        own += "_"
    text = F.col(text_col)
    some = text.rlike("[0-9@]")
    found = F.when(some, F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    new = F.transform(found, lambda m: _pseudonym(m, key))
    parts = docs.select("*", F.struct(
        found.alias("old"), new.alias("new"), F.when(some, F.split(text, ANY)).alias("gaps")).alias(own))
    pieces = F.col(own)
    joined = F.array_join(F.flatten(F.zip_with(
        pieces.gaps, pieces.new, lambda gap, value: F.array(gap, F.coalesce(value, F.lit(""))))), "")
    changed = F.size(F.filter(F.zip_with(pieces.old, pieces.new, lambda a, b: a != b), lambda x: x))
    out = parts.withColumn(text_col, F.when(F.size(pieces.old) > 0, joined).otherwise(text))
    if count_col:
        out = out.withColumn(count_col, F.when(text.isNotNull(), F.when(pieces.old.isNull(), 0).otherwise(changed)))
    return out.drop(own)
