"""Test parsing, money and statistics functions with ANSI mode on and off."""

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tillhouse.functions.money import (
    growth_pct,
    mean_money,
    sale_amount_to_cents,
    to_cents,
    to_money,
)
from tillhouse.functions.parsing import parse_as
from tillhouse.functions.statistics import correlation, least_squares
from tillhouse.functions.text import full_name, null_if_empty
from tillhouse.sources.frames import create_small_dataframe

VALID_INPUTS = {
    "int": {
        " +07 ": 7,
        "-0": 0,
        "\t1\r\n": 1,
        "2147483647": 2**31 - 1,
        "0" * 40 + "7": 7,
    },
    "decimal(14,2)": {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1234567.89": Decimal("1234567.89"),
        " 1. ": Decimal(1),
        "+.5E+1": Decimal(5),
        "0e99": Decimal(0),
        "1e-999999999": Decimal(0),
    },
    "date": {
        "1/2/2021": date(2021, 1, 2),
        "02/29/2024": date(2024, 2, 29),
        "1/1/0001": date.min,
    },
}
INVALID_INPUTS = {
    "int": ["", " ", "1.5", "1e2", "2147483648", "- 1", "\x017", "٣", "1_0", "\u00a01"],
    "decimal(14,2)": [
        "",
        "1,5",
        "$2",
        ".",
        "1e",
        "NaN",
        "٣",
        "999999999999.995",
        "1e999999999",
    ],
    "date": [
        "2/30/2021",
        "1/2/21",
        "2021-01-02",
        " 1/2/2021",
        "1/2/2021\n",
        "1/2/2021 0:00",
    ],
}


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "lenient"])
def ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def evaluate(spark, expression, rows, schema):
    return [
        row[0]
        for row in create_small_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize("kind", VALID_INPUTS)
def test_parses_valid_input_and_returns_null_otherwise(spark, kind):
    expected = VALID_INPUTS[kind] | dict.fromkeys([None, *INVALID_INPUTS[kind]])
    values = evaluate(spark, parse_as(col("text"), kind), zip(expected), "text string")
    assert dict(zip(expected, values, strict=True)) == expected


def test_cents_round_trip_is_lossless(spark):
    amounts = [
        Decimal("999999999999.99"),
        Decimal("-0.01"),
        Decimal("1234567.89"),
        None,
    ]
    round_tripped = evaluate(
        spark, to_money(to_cents("amount")), zip(amounts), "amount decimal(14,2)"
    )
    assert round_tripped == amounts


def test_sale_amount_to_cents_is_exact_up_to_max_amount(spark):
    max_cents = 10**14 - 1
    values_sql = (
        f"id, -id, {max_cents} - id, id - {max_cents}, xxhash64(id) % {max_cents}, NULL"
    )
    cents_df = spark.range(200_000).selectExpr(f"explode(array({values_sql})) AS cents")
    round_tripped = sale_amount_to_cents(to_money("cents").cast("decimal(14,2)"))
    assert cents_df.filter(~round_tripped.eqNullSafe(cents_df.cents)).isEmpty()


def test_mean_is_rounded_to_six_places_and_then_half_even(spark):
    expected = {
        (2001, 2): "10.00",
        (2003, 2): "10.02",
        (-2003, 2): "-10.02",
        (50_001, 100_000): "0.00",
        (50_005, 100_000): "0.01",
    }
    means = evaluate(
        spark, mean_money("c", "n"), [*expected, (0, 0)], "c bigint, n bigint"
    )
    assert means == [*map(Decimal, expected.values()), None]


def test_growth_is_the_exact_quotient_rounded_half_even(spark):
    rng = random.Random(0)
    pairs = [(801, 800), (799, 800), (803, 800), (-5, -800), (0, 150), (10**18 - 1, 1)]
    pairs += [(801 * 10**15 + offset, 800 * 10**15) for offset in (-1, 0, 1)]
    pairs += [
        (rng.randint(-900, 900), rng.choice([-800, -7, 3, 160, 800]))
        for _ in range(300)
    ]
    expected = [
        float(round(Fraction(100 * (current - base), base), 2))
        for current, base in pairs
    ]
    rows = [*pairs, (5, 0), (5, None)]
    growth = evaluate(spark, growth_pct("now", "base"), rows, "now bigint, base bigint")
    assert growth == [*expected, None, None]


def test_text_functions_handle_nulls_and_empty_strings(spark):
    names = [("A", "B"), ("A", None), (None, None), ("", "B")]
    full_names = evaluate(spark, full_name("a", "b"), names, "a string, b string")
    assert full_names == ["A B", "A", "", " B"]
    assert evaluate(spark, null_if_empty("a"), zip(["", " "]), "a string") == [
        None,
        " ",
    ]


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([], (None, None, None)),
        ([(1.0, 2.0)], (None, None, None)),
        ([(1.8, float(y * y)) for y in range(9)], (None, None, None)),
        ([(1.0, 5.0), (2.0, 5.0), (None, 9.0)], (None, 0.0, 5.0)),
        ([(1.0, 3.0), (2.0, 1.0), (7.0, None)], (-1.0, -2.0, 5.0)),
    ],
    ids=["no points", "one point", "constant x", "constant y", "incomplete pair"],
)
def test_correlation_and_least_squares(spark, points, expected):
    points_df = create_small_dataframe(spark, points, "x double, y double").repartition(
        3
    )
    actual = points_df.agg(correlation("x", "y"), *least_squares("x", "y")).first()
    assert tuple(actual) == pytest.approx(expected)
