"""Publish analyses of the stored panel. Unlike the queries, these include its corrections and do not repeat cleaning."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from ladderlake.models.clusters import cluster_countries
from ladderlake.models.forecast import forecast_scores
from ladderlake.models.imputation import impute_factor
from ladderlake.models.moments import correlations, score_regression
from ladderlake.models.peers import nearest_peers
from ladderlake.models.profiles import factor_profiles
from ladderlake.models.year_effects import adjusted_year_means
from ladderlake.operators import marts, movers, standings, trends
from ladderlake.plans.silver.jobs import read_current_panel
from ladderlake.plans.tables import get_analysis_table
from ladderlake.sources.lakehouse import Lakehouse

# Each key matches the name of the query that runs the same analysis on the raw tables.
ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "year_summary": marts.year_summary,
    "rank_pivot": movers.rank_pivot,
    "rank_movers": movers.rank_movers,
    "consistent_top": movers.consistent_top,
    "year_over_year_change": trends.yearly_changes,
    "country_trends": trends.country_trends,
    "panel_gap_fill": trends.fill_gaps,
    "top_ten_turnover": trends.top_turnover,
    "factor_change_drivers": trends.leading_factor_changes,
    "rank_recompute": standings.recompute_ranks,
    "score_decile_moves": standings.decile_moves,
    "factor_leaders": standings.factor_leaders,
    "panel_outliers": standings.outliers,
    "approx_panel_quantiles": standings.percentiles,
    "factor_correlations": correlations,
    "score_factor_regression": score_regression,
    "year_effects": adjusted_year_means,
    "score_forecast": forecast_scores,
    "factor_imputation": impute_factor,
    "similar_countries": lambda panel: nearest_peers(factor_profiles(panel)),
    "country_clusters": lambda panel: cluster_countries(factor_profiles(panel)),
}


def publish_analyses(lake: Lakehouse, names: Iterable[str]) -> None:
    """Run each named analysis and overwrite its gold table."""
    for name in names:
        lake.write(get_analysis_table(name), ANALYSES[name](read_current_panel(lake)))
