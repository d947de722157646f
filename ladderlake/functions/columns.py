"""General helpers for column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, stack

from ladderlake.schema import FIRST_YEAR, LAST_YEAR


def evaluate_once(*cols: Column) -> Column:
    """Evaluate `cols` only once per row. Use as a top-level column, at most once per `select`.

    Spark inlines a projected expression into every downstream filter that references it. Generator output is not
    inlined, so expensive parsing that filters depend on is wrapped in a one-row `stack`.
    """
    return stack(lit(1), *cols)


def year_bitmask() -> Column:
    """Aggregate a group's years into a bitmask, so that two sets of years can be compared with `&`."""
    return expr(f"bit_or(shiftleft(1L, year - {FIRST_YEAR}))")


def bitmask_to_years(bitmask: str) -> Column:
    """Decode a `year_bitmask` into an ascending array of years."""
    return expr(
        f"filter(sequence({FIRST_YEAR}, {LAST_YEAR}), year -> getbit({bitmask}, year - {FIRST_YEAR}) = 1)"
    )


def value_in_year(year: int, value: str) -> Column:
    """Aggregate a country's rows to its `value` in `year`, or null if there is none."""
    return expr(f"max(IF(year = {year}, {value}, NULL))")
