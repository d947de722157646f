"""Tests for parsing dirty numeric strings and for exact arithmetic, with Python's Decimal as the parsing reference."""

import math
import random
import re
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from ladderlake.functions import numbers
from ladderlake.operators import marts
from ladderlake.runtime import create_small_df
from tests.support import make_panel_df, collect_sorted, session_settings

NUMBER_PATTERN = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)
EDGE_CASE_STRINGS = [
    *[
        "0.5005",
        "1.0005",
        "-0.0005",
        "0.00049999999999999999999",
        "0.50049999999999994493",
        "11.9999999999999999999",
    ],
    *["0." + "9" * 30, " +11." + "9" * 40, "-." + "9" * 30],
    *[
        "2147483647",
        "2147483647.9",
        "2147483648",
        "-2147483648",
        "9223372036854775807",
        "9223372036854775808",
    ],
    *[
        "1e20",
        "1e308",
        "1e309",
        "1e-999999999",
        "0e999999999",
        "1E+0003",
        "9" * 400,
        "0" * 50 + "7",
        "-0",
        "+.4",
        "6.",
    ],
    *[
        "",
        " ",
        ".",
        "+",
        "e3",
        "1e",
        "1.5d",
        "1.5f",
        "0x10",
        "0x1p3",
        "1_0",
        "1,5",
        "1.2.3",
        "NaN",
        "inf",
        "Infinity",
    ],
    *["\t7\r\n", "\x0b7\x0c", "\x017", "7\x01", "7 ", "٥", "12th", "=12", "1 2", None],
    *[
        "1\N{ARABIC-INDIC DIGIT FIVE}1",
        "0X1P3",
        "1e999999999",
        "1E-999999999",
        "1-2",
        "1f1",
        "1" + "0" * 15 + ".5",
    ],
]


def parse_exact_decimal(text: str | None) -> Decimal | None:
    return (
        Decimal(text.strip())
        if text and NUMBER_PATTERN.fullmatch(text) and math.isfinite(float(text))
        else None
    )


def get_expected_parse_results(text: str | None) -> tuple:
    number = parse_exact_decimal(text)
    if number is None:
        return (
            None,
            None,
            None,
            None if text is None else "double" if text == "NaN" else "string",
        )
    number = number if float(number) else Decimal(0)
    rounded = number.quantize(Decimal("0.001"), ROUND_HALF_UP, Context(prec=400))
    fits_int32, fits_int64 = (-(2**bits) <= int(number) < 2**bits for bits in (31, 63))
    is_integer = re.fullmatch(r"[+-]?\d+", text) and fits_int64
    column_type = "double" if not is_integer else "int" if fits_int32 else "bigint"
    return (
        float(number),
        float(rounded),
        int(number) if fits_int32 else None,
        column_type,
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers_match_exact_decimal_arithmetic(spark, ansi):
    rng = random.Random(0)
    random_strings = [
        "".join(rng.choices("0123455599.+-e d,", k=rng.randint(1, 7)))
        for _ in range(3000)
    ]
    rounding_ties = [f"{rng.randrange(10_000) / 1000:.3f}5" for _ in range(1000)]
    text_df = create_small_df(
        spark,
        [(text,) for text in [*EDGE_CASE_STRINGS, *random_strings, *rounding_ties]],
        "text string",
    ).repartition(2)
    parsers = (
        numbers.parse_number,
        numbers.parse_measure,
        numbers.parse_rank,
        numbers.narrowest_type,
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed_rows = text_df.select(
            "text", *(parser("text") for parser in parsers)
        ).collect()
    for text, *values, type_index in parsed_rows:
        column_type = None if type_index is None else numbers.VALUE_TYPES[type_index]
        assert (*values, column_type) == get_expected_parse_results(text), text


def test_exact_mean_rounds_half_away_from_zero(spark):
    rows = [
        ("half", 1.0),
        ("half", 1.001),
        ("half", None),
        ("negative", -0.002),
        ("negative", -0.003),
        ("none", None),
    ]
    means_df = (
        create_small_df(spark, rows, "name string, value double")
        .groupBy("name")
        .agg(numbers.exact_mean("value"))
    )
    assert collect_sorted(means_df) == [
        ("half", 1.001),
        ("negative", -0.003),
        ("none", None),
    ]


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_direct_and_incremental_means_are_exact_for_extreme_values(spark, n_partitions):
    cases = {
        (1e306, -1e306): 0.0,
        (1e306,): 1e306,
        (1e20, 0.9, -1e20): 0.3,
        (1.7e308, 1.7e308): 1.7e308,
    }
    cases |= {
        (1e306, 0.9, -1e306): 0.3,
        (5e21, -1e21): 2e21,
        (1e12 + 0.001, -1e12): 0.001,
    }
    rows = [
        (year, f"C{n}", 1, 5.0, value)
        for year, values in enumerate(cases)
        for n, value in enumerate(values)
    ]
    panel_df = make_panel_df(spark, rows).repartition(n_partitions)
    totals_df = marts.add_totals(
        *(
            marts.compute_yearly_totals(panel_df.filter(f"country {op} 'C0'"))
            for op in ("=", "!=")
        )
    )
    assert collect_sorted(
        marts.factor_averages(panel_df), "year", "avg_gdp_per_capita"
    ) == list(enumerate(cases.values()))
    assert collect_sorted(
        marts.means_from_totals(totals_df, ["gdp_per_capita"])
    ) == list(enumerate(cases.values()))


def test_weighted_mean_ignores_weights_of_null_values(spark):
    df = create_small_df(
        spark, [(1.0, 3), (2.0, 1), (None, 50)], "value double, weight int"
    )
    assert collect_sorted(df.agg(numbers.exact_mean("value", "weight"))) == [(1.25,)]


def test_exact_difference_has_no_floating_point_error(spark):
    df = create_small_df(spark, [(0.3, 0.1)], "a double, b double")
    assert collect_sorted(df.select(numbers.exact_difference("a", "b"))) == [(0.2,)]
