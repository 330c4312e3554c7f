"""Column functions against plain-Python models of the historical Java rules."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from spark_helpers import plan_text
from pyspark.sql import functions as F

from clicktally.functions import (
    field_count,
    format_pair,
    narrow_count,
    row_key,
    split_fields,
    split_lines,
    split_nonempty,
    split_space,
    split_whitespace,
    strip_brackets,
)


def java_split(s: str, pattern: str) -> list[str]:
    """``String.split(regex)`` with limit 0: trailing empty strings removed; a
    zero-length input gives [""]; a positive-width match at 0 gives a leading ""."""
    if s == "":
        return [""]
    parts = re.split(pattern, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def model_fields(line: str) -> list[str]:
    t = line.rstrip(",")
    return t.split(",") if t else [""]


def model_whitespace(line: str) -> list[str]:
    return java_split(line, r"[ \t\n\x0b\f\r]+")


def model_space(line: str) -> list[str]:
    return java_split(line, " ")


def model_nonempty(line: str) -> list[str]:
    return re.findall(r"[^ \t\n\r\f]+", line)


def evaluate(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, value STRING")
    rows = df.select("i", fn("value").alias("out")).collect()
    return [r["out"] for r in sorted(rows, key=lambda r: r["i"])]


# Lines of the click-log fixtures: repeats, brackets, CJK, empty topic, stray commas.
CLICK_LINES = [
    "00:00:01,u1,[rain],1,1,example.com/a",
    "00:00:02,u3,[天气],1,2,example.com/d",
    "00:00:03,u4,[it's [new]],1,1,example.com/e",
    "00:00:03,u5,,1,1,example.com/f",
    "00:00:01,u6,[rain],1,1,example.com/g,,",
    "00:00:04,u7,[rain],1,1,",
    "00:00:04,u8,[rain,snow],1,1,example.com/h",
    "",
    ",,,",
    ",a",
]


def test_split_fields_matches_java_rule(spark):
    got = evaluate(spark, CLICK_LINES, split_fields)
    assert got == [model_fields(v) for v in CLICK_LINES]
    counts = evaluate(spark, CLICK_LINES, field_count)
    assert counts == [len(model_fields(v)) for v in CLICK_LINES]
    assert counts[:5] == [6, 6, 6, 6, 6] and counts[5] == 5 and counts[6] == 7 and counts[7] == 1


def test_field_count_of_null_is_null(spark):
    df = spark.createDataFrame([(None,)], "value STRING")
    assert df.select(field_count("value")).first()[0] is None


# Text lines of the tokenizer fixtures.
TEXT_LINES = ["a b a", " a  b ", "a\tb", "a\x0bb", "A a,", "", "  ", "a　b", "x\r", "\ta"]


def test_tokenizer_fixture_cases(spark):
    ws = evaluate(spark, TEXT_LINES, split_whitespace)
    sp = evaluate(spark, TEXT_LINES, split_space)
    ne = evaluate(spark, TEXT_LINES, split_nonempty)
    assert ws[:7] == [["a", "b", "a"], ["", "a", "b"], ["a", "b"], ["a", "b"], ["A", "a,"], [""], []]
    assert sp[:7] == [["a", "b", "a"], ["", "a", "", "b"], ["a\tb"], ["a\x0bb"], ["A", "a,"], [""], []]
    assert ne[:7] == [["a", "b", "a"], ["a", "b"], ["a", "b"], ["a\x0bb"], ["A", "a,"], [], []]
    assert ws[7] == ["a　b"] and sp[8] == ["x\r"] and ws[8] == ["x"] and ws[9] == ["", "a"]


ALPHABET = st.sampled_from(["a", " ", "\t", "\x0b", "　", "\r", "\n", "\f", "b"])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=6), min_size=1, max_size=30))
def test_tokenizers_match_java_models(spark, lines):
    assert evaluate(spark, lines, split_whitespace) == [model_whitespace(v) for v in lines]
    assert evaluate(spark, lines, split_space) == [model_space(v) for v in lines]
    assert evaluate(spark, lines, split_nonempty) == [model_nonempty(v) for v in lines]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(st.sampled_from(["a", ","]), max_size=9), min_size=1, max_size=30))
def test_split_fields_matches_model(spark, lines):
    assert evaluate(spark, lines, split_fields) == [model_fields(v) for v in lines]


def test_strip_brackets_removes_every_bracket(spark):
    got = evaluate(spark, ["[rain]", "[it's [new]]", "a]b[", "", "[[]]"], strip_brackets)
    assert got == ["rain", "it's new", "ab", "", ""]


def test_row_key_and_pair_format(spark):
    df = spark.createDataFrame([("u1", "00:00:01", 7, None), ("", "t", 8, "x")], "uid STRING, t STRING, id BIGINT, n STRING")
    rows = df.select(row_key("uid", "t", "id").alias("k"), format_pair("id", "n").alias("p")).collect()
    assert [tuple(r) for r in rows] == [("u1,00:00:01,7", "7@null"), (",t,8", "8@x")]


def test_narrow_count_raises_on_overflow(spark):
    ok = spark.createDataFrame([(2**31 - 1,), (-(2**31),)], "c BIGINT")
    assert [r[0] for r in ok.select(narrow_count("c")).collect()] == [2**31 - 1, -(2**31)]
    bad = spark.createDataFrame([(2**31,)], "c BIGINT")
    with pytest.raises(Exception, match="32-bit"):
        bad.select(narrow_count("c")).collect()


def test_split_lines_of_documents(spark):
    texts = ["a\nb", "a\r\nb\rc", "a\n", "a\n\n", "\n", "", None, "a\n\r"]
    got = evaluate(spark, texts, split_lines)
    assert got == [["a", "b"], ["a", "b", "c"], ["a"], ["a", ""], [""], [], [], ["a", ""]]


def test_functions_stay_in_generated_code(spark, sf_small):
    df = spark.read.parquet(f"{sf_small}/text_lines.parquet")
    plan = plan_text(df.select(split_whitespace("value"), split_fields("value"), F.size(split_space("value"))))
    assert "Python" not in plan and "codegen id" in plan


def model_lines(text):
    if not text:
        return []
    parts = re.split(r"\r\n|\r|\n", text)
    if text.endswith(("\n", "\r")):
        parts.pop()
    return parts


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(st.sampled_from(["a", "\r", "\n", " "]), max_size=8), min_size=1, max_size=30))
def test_split_lines_matches_model(spark, texts):
    assert evaluate(spark, texts, split_lines) == [model_lines(t) for t in texts]
