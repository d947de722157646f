"""Registry of queries by name, used by the CLI and by tests that cover every query."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ladderlake.plans.analysis import queries as analysis
from ladderlake.plans.corrections import queries as corrections
from ladderlake.plans.curation import queries as curation
from ladderlake.plans.dashboard import queries as dashboard
from ladderlake.plans.estimates import queries as estimates
from ladderlake.plans.gold import queries as gold
from ladderlake.plans.landing import queries as landing
from ladderlake.plans.medallion import queries as medallion
from ladderlake.plans.silver import queries as silver
from ladderlake.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        landing,
        medallion,
        silver,
        gold,
        corrections,
        curation,
        dashboard,
        analysis,
        estimates,
        streaming,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
