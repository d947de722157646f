"""Refresh the dashboard datasets, which are stored as tables that any charting tool can read."""

from pyspark.sql import DataFrame

from ladderlake.operators import dashboard
from ladderlake.plans.tables import CURATED, CURRENT_ANSWERS, DASHBOARD, INSIGHTS
from ladderlake.sources.lakehouse import Lakehouse


def refresh_dashboard(lake: Lakehouse) -> DataFrame:
    """Rebuild the five datasets from the stored curated and insights tables, and return their values in long format."""
    model_column = "llm_model"
    curated = lake.read(CURATED).withColumnRenamed("selected_by", model_column)
    datasets = {
        "top_countries": dashboard.top_countries(
            dashboard.mean_scores(curated, model_column), model_column
        ),
        "trends": dashboard.score_trends(curated, model_column),
        "factors": dashboard.yearly_factor_means(curated, model_column),
        "insights": lake.read(INSIGHTS).select(model_column, "rank", "insight"),
        "count": dashboard.country_count(
            curated, lake.read(CURRENT_ANSWERS), model_column
        ),
    }
    stored = lake.write_all({DASHBOARD[name]: df for name, df in datasets.items()})
    return dashboard.unpivot_datasets(dict(zip(datasets, stored)), model_column)
