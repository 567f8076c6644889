"""Compare the field parsers with Python reference implementations on generated near-valid input."""

import math
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offerlab.functions.fields import parse_date, parse_decimal, parse_id
from offerlab.runtime import create_local_df

few_batches = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def text_batches(*tokens):
    return st.lists(
        st.lists(st.sampled_from(tokens), max_size=6).map("".join),
        min_size=150,
        max_size=150,
    )


def assert_matches_reference_parser(spark, parser, reference_parser, texts):
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    assert dict(df.select("text", parser(F.col("text"))).collect()) == {
        text: reference_parser(text) for text in texts
    }


def convert_or_none(text, allowed_chars, convert):
    try:
        return convert(text) if set(text) <= set(allowed_chars) else None
    except ValueError:
        return None


def plain_id(text):
    number = convert_or_none(text, "0123456789+- ", int)
    return number if number is not None and -(2**63) <= number < 2**63 else None


def plain_decimal(text):
    number = convert_or_none(text, "0123456789+-.eE ", float)
    return number if number is not None and math.isfinite(number) else None


def plain_date(text):
    def convert(date_text):
        month, day, year = date_text.split("/")
        return (
            date(int(year), int(month), int(day))
            if len(month) <= 2 and len(day) <= 2 and len(year) == 4
            else None
        )

    return convert_or_none(text.split(" ")[0], "0123456789/", convert)


@few_batches
@given(
    texts=text_batches(
        "0",
        "7",
        "42",
        " ",
        "+",
        "-",
        ".",
        "\t",
        "٣",
        "e",
        "_",
        str(2**63 - 1),
        str(2**63),
    )
)
def test_parse_id_matches_reference(spark, texts):
    assert_matches_reference_parser(
        spark,
        parse_id,
        plain_id,
        [*texts, str(-(2**63)), str(-(2**63) - 1), "0" * 40 + "5", " +12 "],
    )


@few_batches
@given(
    texts=text_batches(
        "0",
        "5",
        "25",
        "309",
        " ",
        "+",
        "-",
        ".",
        "e",
        "E",
        "D",
        "f",
        "$",
        "NaN",
        "Infinity",
        "0x",
    )
)
def test_parse_decimal_matches_reference(spark, texts):
    assert_matches_reference_parser(
        spark,
        parse_decimal,
        plain_decimal,
        [*texts, "5.0E-4", "1e309", "1e-400", "9" * 400, " -.75 "],
    )


@few_batches
@given(
    texts=text_batches(
        "2/",
        "02/",
        "13/",
        "0/",
        "29/",
        "31/",
        "2024",
        "2025",
        "1900",
        "25",
        " ",
        " 1:00",
        "-",
    )
)
def test_parse_date_matches_reference(spark, texts):
    dates = [
        f"{month}/{day}/{year}"
        for month in (2, 10)
        for day in (10, 29, 32)
        for year in ("0000", 1582, 1900, 2000)
    ]
    assert_matches_reference_parser(
        spark,
        parse_date,
        plain_date,
        [*texts, *dates, "003/4/2025", "3/4/2025x", "3/4/0013 noon"],
    )
