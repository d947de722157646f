"""Numeric parsing of dirty text, and exact arithmetic on values with three decimal places.

A valid number is a finite decimal with an optional sign and exponent; surrounding ASCII whitespace is ignored.
Anything else (`N/A`, `NaN`, `inf`, `1,5`, `12th`) parses as null, regardless of the session's ANSI setting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, octet_length, when

_NUMBER_PATTERN_TEMPLATE = (
    r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+{exponent})?\s*+\z"
)
_NUMBER_PATTERN = _NUMBER_PATTERN_TEMPLATE.format(exponent=r"\d++")
# Rescaling a decimal takes time proportional to its exponent, so extreme exponents fall back to floating point.
_DECIMAL_PATTERN = _NUMBER_PATTERN_TEMPLATE.format(exponent=r"0*\d{1,3}")
_INTEGER_PATTERN = r"\A[+-]?+\d++\z"
# Without an exponent, fractional digits do not affect the integer part, but a cast could round a long fraction into it.
_TRAILING_DECIMALS_PATTERN = r"(?<=\.\d)\d++(?=\s*+\z)"

# Column types from narrowest to widest: each can hold every value of the preceding types.
VALUE_TYPES = ("int", "bigint", "double", "string")

_OVERFLOW_SCALE = "pow(2, 64)"


def _is_simple_number(text: str, without: str) -> str:
    """Build a SQL predicate: `text` is ASCII, starts and ends with a digit, and has no character from `without`.

    This fast path covers nearly all values. A cast alone validates them correctly, at a third of the cost of a regex.
    Callers exclude the characters that their cast would misparse or often fail on, since failed casts are slow.
    """
    digit_checks = [
        f"{text} >= '0'",
        f"{text} < ':'",
        f"contains('0123456789', substr({text}, -1))",
    ]
    exclusion_checks = [f"NOT contains({text}, '{char}')" for char in without]
    return " AND ".join(
        [*digit_checks, f"length({text}) = octet_length({text})", *exclusion_checks]
    )


def _cast_if(condition: str, text: str, data_type: str) -> str:
    return f"IF({condition}, try_cast({text} AS {data_type}), NULL)"


def _matches(text: str, pattern: str) -> str:
    return f"{text} RLIKE r'{pattern}'"


def _finite_or_null(value: str) -> str:
    """Map non-finite values to null, using the fact that infinity times zero is NaN.

    Because `value` appears twice, subexpression elimination evaluates it once, in a separate generated method.
    That keeps a projection of seven numbers under the JVM's 8,000-byte method limit for JIT compilation.
    """
    return f"nanvl({value} + 0 * {value}, NULL)"


def _as_double(text: str) -> str:
    return _finite_or_null(
        _cast_if(
            f"{_is_simple_number(text, without=',xX')} OR {_matches(text, _NUMBER_PATTERN)}",
            text,
            "DOUBLE",
        )
    )


def parse_number(text: str) -> Column:
    """Parse `text` as a double, without rounding."""
    return expr(_as_double(text))


def parse_measure(text: str) -> Column:
    """Parse `text` and round its exact decimal value to three places, with ties away from zero."""
    decimal = _cast_if(
        f"{_is_simple_number(text, without=',eE')} OR {_matches(text, _DECIMAL_PATTERN)}",
        text,
        "DECIMAL(18, 3)",
    )
    double_fallback = _cast_if(_matches(text, _NUMBER_PATTERN), text, "DOUBLE")
    return expr(
        _finite_or_null(f"coalesce(DOUBLE({decimal}), round({double_fallback}, 3))")
    )


def parse_rank(text: str) -> Column:
    """Parse `text` as an integer, truncating toward zero; null on 32-bit overflow."""
    truncated = f"regexp_replace({text}, r'{_TRAILING_DECIMALS_PATTERN}', '')"
    candidates = (
        _cast_if(_is_simple_number(text, without=".,eE"), text, "INT"),
        # A cast would convert the decimal via a double, rounding 11.99999999999999999 up to 12.
        _cast_if(_matches(text, _DECIMAL_PATTERN), truncated, "DECIMAL(38, 28)")
        + " DIV 1",
        _cast_if(_matches(text, _NUMBER_PATTERN), text, "DOUBLE"),
    )
    return expr(
        f"coalesce({', '.join(f'try_cast({candidate} AS INT)' for candidate in candidates)})"
    )


def narrowest_type(text: str) -> Column:
    """Return the `VALUE_TYPES` index of the narrowest type that can hold `text`, or null for null input."""
    as_bigint = _cast_if(
        f"NOT contains({text}, '.') AND {_matches(text, _INTEGER_PATTERN)}",
        text,
        "BIGINT",
    )
    return expr(f"""
        CASE WHEN {as_bigint} IS NOT NULL THEN IF(BIGINT({text}) BETWEEN -2147483648 AND 2147483647, 0, 1)
             WHEN {_as_double(text)} IS NOT NULL OR {text} = 'NaN' THEN 2
             WHEN {text} IS NOT NULL THEN 3
        END""")


def lossless_type(text: str) -> Column:
    """Like `narrowest_type`, but fall back to string if a cast to double would change the parsed rank or measure."""
    round_tripped = f"STRING(try_cast({text} AS DOUBLE))"
    same_rank, same_measure = (
        parse(text).eqNullSafe(parse(round_tripped))
        for parse in (parse_rank, parse_measure)
    )
    # A double preserves 15 digits. With an OR, Spark would evaluate the checks' common subexpressions for every value.
    is_lossless = when(octet_length(text) > 15, same_rank & same_measure).otherwise(
        True
    )
    return when(is_lossless, narrowest_type(text)).otherwise(
        VALUE_TYPES.index("string")
    )


def thousandths(value: str) -> Column:
    """Scale a three-decimal value to a whole number of thousandths.

    Sums of integer-valued doubles are exact and order-independent up to 2**52, the total of roughly 800 billion
    scores. Larger sums lose precision instead of overflowing.
    """
    return expr(f"rint({value} * 1000)")


def exact_totals(value: str, weight: str | None = None) -> dict[str, str]:
    """Build the additive partial aggregates `count`, `total` and `vast` for three-decimal values, as SQL.

    `total` is the exact decimal sum, in thousandths, of values with magnitude below 1e22. Larger values do not fit the
    decimal type and go into the floating-point sum `vast`, scaled down by a power of two to prevent overflow.
    """
    weight_factor = f" * {weight}" if weight else ""
    small_scaled = f"CAST(BIGINT(rint({value} * 1000)) AS DECIMAL(28, 0))"
    large_scaled = f"CAST(try_cast({value} AS DECIMAL(26, 3)) * 1000 AS DECIMAL(28, 0))"
    return {
        "count": (
            f"sum(IF({value} IS NULL, 0, {weight}))" if weight else f"count({value})"
        ),
        "total": f"sum(CASE WHEN abs({value}) < 1e12 THEN {small_scaled} WHEN abs({value}) < 1e22 THEN {large_scaled} END{weight_factor})",
        "vast": f"sum(IF(abs({value}) < 1e22, 0, {value} / {_OVERFLOW_SCALE}{weight_factor}))",
    }


def mean_from_totals(count: str, total: str, vast: str) -> Column:
    """Compute the mean from `exact_totals` aggregates, rounded to three decimal places with ties away from zero."""
    exact_part = f"round(try_divide(coalesce(DOUBLE({total}), 0), {count})) / 1000"
    return expr(f"{exact_part} + try_divide({vast}, {count}) * {_OVERFLOW_SCALE}")


def exact_mean(value: str, weight: str | None = None) -> Column:
    """Aggregate three-decimal values into their mean, rounded to three decimal places. The result never overflows."""
    return mean_from_totals(**exact_totals(value, weight))


def exact_difference(left: str, right: str) -> Column:
    """Compute `left - right` for three-decimal values without floating-point rounding artifacts."""
    return expr(f"(rint({left} * 1000) - rint({right} * 1000)) / 1000")
