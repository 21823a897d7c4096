"""Column rules on small rows built here, including odd values."""

from __future__ import annotations

from pyspark.sql import functions as F

from keysync.functions import (
    escape_spaces,
    extract_parenthesized,
    first_number,
    first_token,
    fold,
    is_blank,
    keep_digits,
    normalize_key,
    parse_flag,
    prefix_by_category,
    repair_encoding,
    truncate,
)


def one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_key(spark):
    got = one(spark, normalize_key, ["AB", " ab\t", "001", "1", None, "\x0bCaffÈ\n", "a b"])
    assert got == ["ab", "ab", "001", "1", "", "caffÈ", "a b"]


def test_fold_is_idempotent_and_ascii_only(spark):
    values = [None, "", "  kg ", "caffè", "\tA b\r"]
    once = one(spark, fold, values)
    assert once == ["", "", "KG", "CAFFè", "A B"]
    assert one(spark, fold, once) == once


def test_truncate_counts_characters_not_bytes(spark):
    assert one(spark, truncate, ["KGM", " KG", "è€x", "K", None]) == ["KG", " K", "è€", "K", None]


def test_truncate_then_fold_order(spark):
    # ' KG' is cut first, then trimmed: it folds to 'K', unlike 'KG'.
    assert one(spark, lambda c: fold(truncate(c)), [" KG", "kgm"]) == ["K", "KG"]


def test_keep_digits(spark):
    assert one(spark, keep_digits, ["C24-1", "ABC", None, "٣1"]) == ["241", "", "", "1"]


def test_extract_parenthesized(spark):
    got = one(spark, extract_parenthesized, ["Acme (AC) (Z)", "AC", "x()", None, "a (b (c) d", "(\n)"])
    assert got == ["AC", "AC", "", None, "b (c", "\n"]


def test_first_token(spark):
    assert one(spark, first_token, ["  10 - Active", "\t10 x", "   ", "", None]) == ["10", "\t10", "", "", ""]


def test_first_number(spark):
    assert one(spark, first_number, ["G12-34", "ABC", None, "007"]) == ["12", "ABC", None, "007"]


def test_escape_spaces(spark):
    assert one(spark, escape_spaces, [" SS 25 ", "A\tB", None]) == ["§SS§25§", "A\tB", None]


def test_prefix_by_category(spark):
    df = spark.createDataFrame(
        [("KP", "07"), ("PF", "07"), ("XX", "07"), ("SL_K", None), (None, "07"), ("kp", "07")], "c string, v string"
    )
    got = [r[0] for r in df.select(prefix_by_category("c", "v")).collect()]
    assert got == ["107", "07", None, "3", None, None]


def test_parse_flag(spark):
    got = one(spark, parse_flag, ["on", "y", "", " YES ", "1", "true", "no", "0", None])
    assert got == [True, False, False, True, True, True, False, False, None]


def test_repair_encoding(spark):
    df = spark.createDataFrame([(bytearray(b"c\xe8"),), (bytearray(b"c\xc3\xa8"),), (None,)], "b binary")
    assert [r[0] for r in df.select(repair_encoding("b")).collect()] == ["cè", "cè", None]


def test_is_blank(spark):
    got = one(spark, is_blank, [None, "", " 0 ", "0", "00", "x", "\t"])
    assert got == [True, True, True, True, False, False, True]
