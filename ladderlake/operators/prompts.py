"""Build the prompt that asks a language model to curate the panel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    format_string,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from ladderlake.operators.marts import year_summary
from ladderlake.operators.movers import LEADING_RANK, select_notable_countries
from ladderlake.schema import FIRST_YEAR, LAST_YEAR

MIN_PICKS = 15
MAX_PICKS = 20
N_INSIGHTS = 5

_PROMPT_TEMPLATE = f"""\
Help curate a dashboard on yearly happiness rankings of countries, {FIRST_YEAR} to {LAST_YEAR}.

Mean score and number of countries in each year:
%s

Risers (most places gained from {FIRST_YEAR} to {LAST_YEAR}):
%s

Decliners (most places lost from {FIRST_YEAR} to {LAST_YEAR}):
%s

Steady leaders (most years in the top {LEADING_RANK}):
%s

Choose the {MIN_PICKS} to {MAX_PICKS} countries that tell most about these rankings. Cover steady leaders, \
risers, decliners and diverse regions, and spell names exactly as they are given.

Answer only with JSON: one object with these fields, and no text before or after it.
- "important_countries": a list of the chosen names
- "key_insights": a list of {N_INSIGHTS} sentences, each stating one finding
- "reasoning": one line on how you chose"""


def _collect_countries_by_role(role: str) -> Column:
    entries = collect_list(when(col("role") == role, struct("position", "country")))
    return sort_array(entries)["country"]


def _format_bullets(names: str) -> Column:
    lines = transform(names, lambda name: concat(lit("- "), name))
    return when(size(names) > 0, array_join(lines, "\n")).otherwise("(none)")


def curation_prompt(panel: DataFrame) -> DataFrame:
    """Return one row with the year summary, the three lists of notable countries, and the rendered `prompt`."""
    year_summaries = year_summary(panel).select(
        struct("year", "avg_score", "n_countries").alias("summary")
    )
    prompt_inputs = select_notable_countries(panel).unionByName(
        year_summaries, allowMissingColumns=True
    )
    role_by_column = {
        "improvers": "improver",
        "decliners": "decliner",
        "consistent_top": "leader",
    }
    aggregated = prompt_inputs.agg(
        sort_array(collect_list("summary")).alias("year_summary"),
        *(
            _collect_countries_by_role(role).alias(name)
            for name, role in role_by_column.items()
        ),
    )
    return aggregated.withColumn(
        "prompt",
        format_string(
            _PROMPT_TEMPLATE,
            to_json("year_summary"),
            *map(_format_bullets, role_by_column),
        ),
    )
