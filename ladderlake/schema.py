"""The standard ranking report schema and its source column mappings for each year.

To ingest a new year, add it to `SOURCE_COLUMNS`.
"""

RANK = "happiness_rank"
SCORE = "happiness_score"
FACTORS = (
    "gdp_per_capita",
    "social_support",
    "health",
    "freedom",
    "generosity",
    "corruption",
)
MEASURES = (SCORE, *FACTORS)
REPORT_COLUMNS = ("country", RANK, *MEASURES)
PANEL_COLUMNS = ("year", *REPORT_COLUMNS)
PANEL_KEY = ("year", "country")

# The three header dialects of the published files: standard column -> sanitized, lowercase source column name.
_DIALECT_2015 = {
    "country": "country",
    "happiness_rank": "happiness_rank",
    "happiness_score": "happiness_score",
    "gdp_per_capita": "economy_gdp_per_capita",
    "social_support": "family",
    "health": "health_life_expectancy",
    "freedom": "freedom",
    "generosity": "generosity",
    "corruption": "trust_government_corruption",
}
_DIALECT_2017 = _DIALECT_2015 | {
    "gdp_per_capita": "economy__gdp_per_capita_",
    "health": "health__life_expectancy_",
    "corruption": "trust__government_corruption_",
}
_DIALECT_2018 = {
    "country": "country_or_region",
    "happiness_rank": "overall_rank",
    "happiness_score": "score",
    "gdp_per_capita": "gdp_per_capita",
    "social_support": "social_support",
    "health": "healthy_life_expectancy",
    "freedom": "freedom_to_make_life_choices",
    "generosity": "generosity",
    "corruption": "perceptions_of_corruption",
}
SOURCE_COLUMNS = {
    2015: _DIALECT_2015,
    2016: _DIALECT_2015,
    2017: _DIALECT_2017,
    2018: _DIALECT_2018,
    2019: _DIALECT_2018,
}

YEARS = tuple(SOURCE_COLUMNS)
FIRST_YEAR = min(YEARS)
LAST_YEAR = max(YEARS)

# Columns present only in the early years. They are not part of the panel.
EXTRA_COLUMNS = {
    2015: ("region", "residual", "score_error"),
    2016: ("region", "residual", "score_low", "score_high"),
    2017: ("residual", "score_low", "score_high"),
}

# Alias -> canonical name for spellings that vary between published years. Used when no alias table is provided.
PUBLISHED_ALIASES = {
    "Hong Kong S.A.R., China": "Hong Kong",
    "Macedonia": "North Macedonia",
    "Northern Cyprus": "North Cyprus",
    "Somaliland region": "Somaliland Region",
    "Taiwan Province of China": "Taiwan",
    "Trinidad & Tobago": "Trinidad and Tobago",
}

ALIAS_SCHEMA = "alias_name string, canonical_name string"
DELIVERY_SCHEMA = (
    "file_id bigint, file_name string, arrived_at timestamp_ntz, content string"
)
RESPONSE_SCHEMA = (
    "response_id bigint, llm_model string, answered_at timestamp_ntz, raw string"
)
ARCHIVE_SCHEMA = "response_id bigint, key_insights array<string>"
REQUEST_SCHEMA = (
    "request_id bigint, llm_model string, requested_at timestamp_ntz, prompt string"
)
RECORDING_SCHEMA = (
    "reply_id bigint, llm_model string, prompt string, max_tokens int, recorded_at timestamp_ntz, elapsed_ms bigint, "
    "http_status int, body string"
)


def get_file_name(year: int) -> str:
    """Return the expected file name for a year's reports."""
    return f"{year}.csv"


def get_raw_schema(year: int) -> str:
    """Return the DDL schema of the required columns in a year's raw table, all typed as strings."""
    return ", ".join(f"{source} string" for source in SOURCE_COLUMNS[year].values())
