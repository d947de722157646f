"""Factor profiles used to compare countries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from ladderlake.functions.numbers import thousandths
from ladderlake.schema import FACTORS


def factor_profiles(panel: DataFrame) -> DataFrame:
    """Return the unrounded mean of each factor per country, dropping countries where any factor is always null."""
    means = [(avg(thousandths(name)) / 1000).alias(name) for name in FACTORS]
    return panel.groupBy("country").agg(*means).dropna(subset=FACTORS)
