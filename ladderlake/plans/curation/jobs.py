"""Jobs that build the curated gold tables from the stored panel and model responses."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from ladderlake.operators import answers, picks
from ladderlake.operators.prompts import curation_prompt
from ladderlake.plans.silver.jobs import read_current_panel
from ladderlake.plans.tables import (
    CURATED,
    CURRENT_ANSWERS,
    INSIGHTS,
    MODEL_CALLS,
    REJECTED_RESPONSES,
)
from ladderlake.runtime import staged
from ladderlake.sources.lakehouse import Lakehouse
from ladderlake.sources.model_endpoint import ChatEndpoint, call_models

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CurationReport:
    curated_rows: int
    curated_countries: int
    insights: int
    unusable_responses: int


def request_curation(
    lake: Lakehouse, panel: DataFrame, endpoints: Sequence[ChatEndpoint]
) -> DataFrame:
    """Send the curation prompt to each endpoint, append the raw responses to the call log, and return the log."""
    lake.append(
        MODEL_CALLS,
        call_models(curation_prompt(panel), endpoints, run=uuid.uuid4().hex),
    )
    return lake.read(MODEL_CALLS)


def curate(lake: Lakehouse, responses: DataFrame) -> CurationReport:
    """Overwrite the curated and insights tables using each model's latest valid response.

    Invalid responses go to a reject table and never supersede valid ones. Both tables are written even if empty.
    """
    panel = read_current_panel(lake)
    parsed = answers.parse_responses(responses)
    with staged(
        lake.spark, answers.get_latest_and_invalid(parsed)
    ) as latest_and_invalid:
        current_answers, rejected = lake.write_all(
            {
                CURRENT_ANSWERS: latest_and_invalid.filter("status = 'ok'").drop("raw"),
                REJECTED_RESPONSES: latest_and_invalid.filter("status != 'ok'").select(
                    *answers.REJECT_COLUMNS
                ),
            }
        )
    curated, insights = lake.write_all(
        {
            CURATED: picks.build_curated_panels(current_answers, panel).drop(
                "response_id"
            ),
            INSIGHTS: answers.explode_insights(current_answers).drop("response_id"),
        }
    )
    count_subqueries = [df.agg(count("*")).scalar() for df in (insights, rejected)]
    report = CurationReport(
        *curated.agg(count("*"), count_distinct("country"))
        .select("*", *count_subqueries)
        .first()
    )
    log.info("%s", report)
    return report
