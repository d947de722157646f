"""Definitions of all tables written by the jobs."""

from ladderlake.schema import YEARS
from ladderlake.sources.lakehouse import Table

RAW = {
    year: Table(
        "bronze", f"raw_{year}", f"The rows of {year}, unchanged, under safe names"
    )
    for year in YEARS
}
RAW_REPORTS = Table(
    "bronze",
    "raw_reports",
    "The rows of all streamed files as unchanged text, under standard names",
)
REFUSED_FILES = Table(
    "bronze", "refused_files", "Landed files that were not loaded, and why"
)
REFUSED_STREAMED_FILES = Table(
    "bronze", "refused_streamed_files", "Streamed files that were not loaded, and why"
)
MODEL_CALLS = Table(
    "bronze", "model_calls", "The raw answer or the error of every call to a model"
)
REPLAYED_CALLS = Table(
    "bronze",
    "replayed_calls",
    "The recorded answer or the failure for every waiting request",
)

PANEL = Table(
    "silver",
    "panel",
    "One cleaned, typed row per country and year",
    ("year",),
    shard_by="country",
)
PANEL_CHANGES = Table(
    "silver",
    "panel_changes",
    "Entering and leaving rows that await folding in",
    ("revision",),
)
PANEL_HISTORY = Table(
    "silver",
    "panel_history",
    "Every version of each rank and score, with its time in force",
)
REJECTED_ROWS = Table(
    "silver", "rejected_rows", "Raw rows that cannot enter the panel, with the reason"
)
PARSED_RESPONSES = Table(
    "silver",
    "parsed_responses",
    "The status and the structured answer of every model response",
)
REJECTED_RESPONSES = Table(
    "silver",
    "rejected_responses",
    "Model responses without a usable answer, with their text",
)
CURRENT_ANSWERS = Table(
    "silver", "current_answers", "The newest usable answer of each model"
)

TOP_TEN = Table(
    "gold",
    "top_ten_per_year",
    "The countries ranked in the top ten of each year",
    ("year",),
)
RANKINGS = Table(
    "gold", "rankings_over_time", "Every country's rank and score in each of its years"
)
SCORE_AVERAGES = Table("gold", "avg_score_per_year", "The mean score of each year")
FACTOR_AVERAGES = Table(
    "gold", "factor_averages", "The mean of each factor in each year"
)
PANEL_TOTALS = Table(
    "gold", "panel_totals", "Counts and sums per year of the panel, behind the means"
)
REFRESH_REPORT = Table(
    "gold", "refresh_report", "What the last merge of corrections changed in each year"
)

CURATED = Table(
    "gold",
    "ai_curated",
    "The panel rows of the countries in each model's newest answer",
)
INSIGHTS = Table(
    "gold", "ai_insights", "The numbered insights of each model's newest answer"
)
ALL_CURATED = Table(
    "gold",
    "ai_curated_by_response",
    "The panel rows of the countries picked in every answer",
)
ALL_INSIGHTS = Table(
    "gold", "ai_insights_by_response", "The numbered insights of every answer"
)
RULE_CURATED = Table(
    "gold",
    "rule_curated",
    "The panel rows of the steady leaders, strongest risers and fallers",
)
SELECTIONS = Table(
    "gold",
    "current_selections",
    "The valid picks of each model's newest answer",
    shard_by="llm_model",
)
DAILY_RESPONSES = Table(
    "gold",
    "daily_responses",
    "Usable and broken responses per day and model",
    shard_by="day",
)

DASHBOARD = {
    "top_countries": Table(
        "gold", "dashboard_top_countries", "Bar chart: curated countries by mean score"
    ),
    "trends": Table(
        "gold",
        "dashboard_trends",
        "Line chart: the yearly score of each curated country",
    ),
    "factors": Table(
        "gold",
        "dashboard_factors",
        "Table: yearly factor means over the curated countries",
    ),
    "insights": Table("gold", "dashboard_insights", "Table: the models' insights"),
    "count": Table(
        "gold", "dashboard_count", "Counter: the number of curated countries"
    ),
}


def get_analysis_table(name: str) -> Table:
    """Return the gold table definition for the named panel analysis."""
    return Table(
        "gold",
        f"analysis_{name}",
        f"Analysis of the stored panel: {name.replace('_', ' ')}",
    )
