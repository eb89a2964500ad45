"""Test cleaning and parsing against Python's string, decimal and date handling."""

import decimal
import re
from datetime import date, datetime, timezone
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from daybook.functions.money import add_amounts, round_to_cents
from daybook.functions.parsing import parse_date, parse_number, parse_timestamp
from daybook.functions.text import NULL_TOKENS, WHITE_SPACE, clean_text
from daybook.operators.cleaning import standardize_items, standardize_orders
from daybook.sources.tables import RAW_ITEMS
from tests.comparing import assert_same_rows

few_large_examples = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def apply_to_texts(spark, transform, texts) -> dict:
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    result = (
        df.select("text", transform(col("text")).alias("value")).toArrow().to_pydict()
    )
    return dict(zip(result["text"], result["value"]))


def utc(*parts) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def test_null_tokens_require_exact_match(spark):
    expected = dict.fromkeys([*NULL_TOKENS, "", None]) | {
        " NA ": "NA",
        "none": "none",
        "Na": "Na",
    }
    assert apply_to_texts(spark, clean_text, expected) == expected


def test_null_tokens_are_configurable(spark):
    raw_df = spark.createDataFrame([("NA",), ("-",)], "order_id string")
    assert [row[0] for row in standardize_orders(raw_df, ["-"]).collect()] == [
        "NA",
        None,
    ]
    assert [row[0] for row in standardize_orders(raw_df, []).collect()] == ["NA", "-"]


@few_large_examples
@given(
    st.lists(st.text(WHITE_SPACE + "\u200b\ufeff\x00!~aé📦", max_size=6), min_size=60)
)
def test_trimming_matches_python_strip(spark, texts):
    assert apply_to_texts(spark, clean_text, texts) == {
        text: text.strip() or None for text in texts
    }


def test_parses_timestamps(spark):
    expected = {
        "2024-01-05": utc(2024, 1, 5),
        "2024-03-10 02:30:00": utc(2024, 3, 10, 2, 30),
        "2024-01-05T08:00:00+07:00": utc(2024, 1, 5, 1),
        "2024-01-05T23:40:00.5-08:00": utc(2024, 1, 6, 7, 40, 0, 500_000),
        "2024-02-29T23:59:59.999999Z": utc(2024, 2, 29, 23, 59, 59, 999_999),
        "1582-10-10": utc(1582, 10, 10),
    }
    assert apply_to_texts(spark, parse_timestamp, expected) == expected


def test_date_parsing_ignores_time_and_utc_offset(spark):
    expected = dict.fromkeys(
        ["2024-01-05", "2024-01-05T23:40:00-08:00"], date(2024, 1, 5)
    )
    assert apply_to_texts(spark, parse_date, expected) == expected


@pytest.mark.parametrize("parse", [parse_date, parse_timestamp])
def test_invalid_dates_and_timestamps_parse_to_null(spark, parse):
    texts = [
        *[
            "2024",
            "2024-01",
            "2024-1-5",
            "05/01/2024",
            "2023-02-29",
            "0000-01-01",
            "now",
        ],
        *["2024-01-05 junk", "2024-01-05Z", "2024-01-05\n", "２０２４-01-05"],
        *[
            f"2024-01-05T{time}"
            for time in ("10:00", "24:00:00", "23:59:60", "10:00:00.")
        ],
        *[
            f"2024-01-05T10:00:00{suffix}"
            for suffix in (".1234567", "+0700", "+07:60", "z", " UTC")
        ],
    ]
    assert apply_to_texts(spark, parse, texts) == dict.fromkeys(texts)


def test_parses_numbers(spark):
    valid_cases = {
        "+2": "2",
        "2.": "2",
        ".5": "0.5",
        "4E-3": "0.004",
        "-0.0000005": "-0.000001",
        "999999999999.9999994": "999999999999.999999",
        "0e50": "0",
        "1e-999999999": "0",
        "1e-99999999999999": "0",
        "0" * 60 + "7": "7",
    }
    invalid_cases = (
        "NaN inf 1d 1,5 1_000 0x10 $3 ２ . - 1e 1e12 -1e12 1e2147483647".split()
    )
    expected = {text: Decimal(value) for text, value in valid_cases.items()}
    expected |= dict.fromkeys(invalid_cases)
    assert apply_to_texts(spark, parse_number, expected) == expected


@few_large_examples
@given(
    st.lists(
        st.from_regex(
            r"[+-]?[0-9]{0,14}\.?[0459]{0,12}([eE][+-]?[0-9]{0,2})?", fullmatch=True
        ),
        min_size=30,
    )
)
def test_number_parsing_matches_python_decimal(spark, texts):
    def parse_with_python(text: str) -> Decimal | None:
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text):
            return None
        context = decimal.Context(prec=200, rounding=decimal.ROUND_HALF_UP)
        value = context.quantize(Decimal(text), Decimal("1e-6"))
        return value if abs(value) < 10**12 else None

    assert apply_to_texts(spark, parse_number, texts) == {
        text: parse_with_python(text) for text in texts
    }


def test_round_to_cents_uses_half_even_rounding(spark):
    amounts = ["0.125", "0.135", "-0.125", "0.1251"]
    rounded = apply_to_texts(
        spark, lambda text: round_to_cents(parse_number(text)), amounts
    )
    assert list(rounded.values()) == [
        Decimal(value) for value in ("0.12", "0.14", "-0.12", "0.13")
    ]


def test_add_amounts_preserves_twelve_decimal_places(spark):
    def double_amount(text):
        return add_amounts(text.cast("decimal(38,12)"), text.cast("decimal(38,12)"))

    assert apply_to_texts(spark, double_amount, ["1e-12", None]) == {
        "1e-12": Decimal("2e-12"),
        None: 0,
    }


def test_cleaning_does_not_depend_on_ansi_mode(spark, configure, messy_dir):
    ansi_result = standardize_items(RAW_ITEMS.read(spark, messy_dir)).toArrow()
    configure("spark.sql.ansi.enabled", False)
    assert_same_rows(standardize_items(RAW_ITEMS.read(spark, messy_dir)), ansi_result)
