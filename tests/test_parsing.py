"""Line parsing, year extraction, genre unpacking and rounding edge cases.

All lines and titles below are made up for the tests.
"""

import pytest

from flickfit.functions.parsing import release_year
from flickfit.functions.rounding import clamp_stars, round_to_step
from flickfit.operators.enrich import explode_genres
from flickfit.sources.lines import (
    parse_catalog_lines, parse_rating_lines, validate_catalog_lines, validate_rating_lines,
)

LINES = "source_file string, line_no bigint, line string"


def _lines(spark, texts):
    return spark.createDataFrame([("f.dat", i + 1, t) for i, t in enumerate(texts)], LINES)


def test_rating_fields(spark):
    rows = parse_rating_lines(_lines(spark, [
        "3::x::3", "1::2::4.5::100", "  7\t8\t3\t9 \r", "", "   ", "1::2::4,5::9",
        "1::2::3::4::5", "99999999999999999999::1::2::3", "1:2:3:4", "5::6::7"])).orderBy("line_no").collect()
    got = [tuple(r)[2:] for r in rows]
    assert got == [
        (3, None, 3.0, None),
        (1, 2, 4.5, 100),
        (7, 8, 3.0, 9),
        (1, 2, None, 9),
        (1, 2, 3.0, 4),
        (None, 1, 2.0, 3),
        (None, None, None, None),
        (5, 6, 7.0, None),
    ]


def test_rating_rejection_reasons(spark):
    checked = validate_rating_lines(_lines(spark, [
        "1::2::4.5::100", " \t", "1::2::3", "1::x::3::4", "1::2::7::4", "0::2::3::4", "1::2::3::4::5",
        "userId::movieId::rating::timestamp"]))
    reasons = [r["reason"] for r in checked.orderBy("line_no").collect()]
    assert reasons == [None, "blank", "fields", "number", "range", "range", "fields", "number"]


def test_catalog_fields(spark):
    rows = parse_catalog_lines(_lines(spark, [
        '10::"Great" Film: A, The (1995)::Drama', "1::A::x::y", "1::A", "no separator",
        "\ufeff5::B::C", " 12 ::T::G", "-3::T::G"])).orderBy("line_no").collect()
    got = [tuple(r)[2:] for r in rows]
    assert got == [
        (10, '"Great" Film: A, The (1995)', "Drama"),
        (1, "A", "x::y"),
        (1, "A", ""),
        (None, "", ""),
        (None, "B", "C"),
        (12, "T", "G"),
        (-3, "T", "G"),
    ]
    reasons = [r["reason"] for r in validate_catalog_lines(_lines(spark, [
        "1::A::B", "1::A::x::y", "0::A::B", "movieId::title::genres", "::::"])).orderBy("line_no").collect()]
    assert reasons == [None, "fields", "id", "id", "id"]


@pytest.mark.parametrize("title,year", [
    ("Heat (1995)", 1995), ("Heat (1995) ", None), ("abc", None), ("X (1995-1997)", 1997),
    (None, None), ("Y (199?)", None), ("東京物語 (1953)", 1953), ("1995)", 1995),
])
def test_release_year(spark, title, year):
    df = spark.createDataFrame([(title,)], "title string")
    assert df.select(release_year("title")).first()[0] == year


def test_explode_genres(spark):
    df = spark.createDataFrame(
        [(1, "Drama|War"), (2, None), (3, ""), (4, "Drama|"), (5, " | "), (6, "Drama|Drama")],
        "k int, genres string")
    got = sorted((r["k"], r["genres"]) for r in explode_genres(df).collect())
    assert got == [(1, "Drama"), (1, "War"), (2, None), (3, ""), (4, ""), (4, "Drama"),
                   (5, " "), (5, " "), (6, "Drama"), (6, "Drama")]


def test_round_then_clamp(spark):
    vals = [-0.3, 0.25, 0.75, 3.25, 3.75, 5.25, 5.4, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, x double")
    got = [r[0] for r in df.orderBy("i").select(clamp_stars(round_to_step("x"))).collect()]
    assert got == [0.5, 0.5, 1.0, 3.0, 4.0, 5.0, 5.0, None]


def test_text_delivery_lines_are_numbered(spark, tmp_path):
    from flickfit.sources.lines import read_text_delivery
    # a made-up delivery file
    path = tmp_path / "ratings_delta.dat"
    path.write_text("1::2::4::100\n\n3::4::3.5::200\n")
    rows = read_text_delivery(spark, str(path)).orderBy("line_no").collect()
    assert [(r["line_no"], r["line"]) for r in rows] == [(1, "1::2::4::100"), (2, ""), (3, "3::4::3.5::200")]
    assert rows[0]["source_file"].endswith("ratings_delta.dat")
    parsed = parse_rating_lines(read_text_delivery(spark, str(path))).count()
    assert parsed == 2


def test_numbers_do_not_depend_on_how_files_are_cut(spark, tmp_path):
    from flickfit.sources.lines import read_text_delivery
    # made-up files: long and blank lines, carriage returns, characters of several bytes
    texts = {"a.dat": "".join(f"{k}::é{'x' * (k * 37 % 90)}::{k}\r\n" + "\n" * (k % 3) for k in range(60)),
             "b.dat": "no line feed at the end\n\nlast", "c.dat": "", "d.dat": "\n", "e.dat": "\u2028\x0b\x85日本\n\r\n"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    want = {(name, k, line) for name, text in texts.items()
            for k, line in enumerate(text.removesuffix("\n").split("\n") if text else [], 1)}
    key, before = "spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("61", "1000", "128m"):
            spark.conf.set(key, size)
            found = [tuple(r) for r in read_text_delivery(spark, str(tmp_path)).collect()]
            assert len(found) == len(want) and set(found) == want
    finally:
        spark.conf.set(key, before)
