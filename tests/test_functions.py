import re
from itertools import product

import pytest

from blendrank.functions.numbers import (
    invalid_number_reason,
    has_invalid_number,
    parse_number,
)
from blendrank.functions.quoting import literal, quoted
from blendrank.functions.scoring import score
from blendrank.functions.text import loose_name_key, name_key, normalize_name, nth_token
from tests.awkward import INVALID_NUMBER_STRINGS, VALID_NUMBER_STRINGS
from tests.builders import make_df
from tests.compare import assert_rows_equal


def make_text_df(spark, values):
    return make_df(spark, [(value,) for value in values], "text STRING")


def test_number_parsing_matches_reference_on_short_strings(spark):
    candidates = [
        "".join(chars)
        for n in range(5)
        for chars in product("1.-+e \n\u00a0", repeat=n)
    ]
    candidates += VALID_NUMBER_STRINGS + INVALID_NUMBER_STRINGS

    def build_expected_row(text):
        is_number = text is not None and re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text.strip()
        )
        return (
            text,
            float(text) if is_number else None,
            text is not None and not is_number,
        )

    parsed_df = make_text_df(spark, candidates).select(
        "text", parse_number("text"), has_invalid_number("text")
    )
    assert_rows_equal(parsed_df, map(build_expected_row, candidates))


def test_number_validation_checks_multiple_columns_independently(spark):
    is_valid = {
        None: True,
        " 1.": True,
        "": False,
        "1;2": False,
        ";": False,
        "--": False,
    }
    columns = ["a", "b"]
    pairs = list(product(is_valid, repeat=2))
    reasons = [
        (
            "a is not a number"
            if not is_valid[a]
            else None if is_valid[b] else "b is not a number"
        )
        for a, b in pairs
    ]
    result_df = make_df(spark, pairs, "a STRING, b STRING").select(
        "*", invalid_number_reason(columns), has_invalid_number(*columns)
    )
    assert_rows_equal(
        result_df,
        [(*pair, reason, reason is not None) for pair, reason in zip(pairs, reasons)],
    )


@pytest.mark.parametrize("value", ["it's \\n `x`", True, -3, 1e-300, float("inf")])
def test_identifiers_and_literals_round_trip_through_sql(spark, value):
    assert spark.sql(
        f"SELECT {literal(value)} AS {quoted(str(value))}"
    ).first().asDict() == {str(value): value}


def test_nth_token_is_one_based(spark):
    expected = {
        "Over 850.5": "850.5",
        "\n Over\u00a0 7.5 yards": "7.5",
        "Over": None,
        "": None,
        None: None,
    }
    assert_rows_equal(
        make_text_df(spark, expected).select("text", nth_token("text", 2)),
        expected.items(),
    )
    with pytest.raises(ValueError):
        nth_token("text", 0)


def test_name_normalization_levels(spark):
    expected = [
        ("D.J. O’Neil-Ray Jr.", "DJ O’Neil-Ray Jr", "djoneilrayjr", "djoneilray"),
        ("BJØRN  Añez III ", "BJØRN  Añez III ", "bjørnañeziii", "bjornanez"),
        ("Zoe\u0308 Aviv", "Zoe\u0308 Aviv", "zoe\u0308aviv", "zoeaviv"),
    ]
    names_df = make_text_df(spark, [row[0] for row in expected])
    assert_rows_equal(
        names_df.select(
            "text", normalize_name("text"), name_key("text"), loose_name_key("text")
        ),
        expected,
    )


def test_score_accepts_literal_or_column_weights(spark):
    df = make_df(
        spark,
        [(2.0, 10.0, 0.5), (None, 10.0, 0.5)],
        "tds DOUBLE, `rush yards` DOUBLE, weight DOUBLE",
    )
    assert_rows_equal(
        df.select(score({"tds": -6, "rush yards": "weight"})), [(-7.0,), (None,)]
    )
