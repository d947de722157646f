"""Tests for prompts, model calls, curated tables and fact checking. Model responses and tokens are synthetic."""

import json
from statistics import correlation
from urllib.error import HTTPError

import pytest

from ladderlake.operators import marts, movers
from ladderlake.operators.answers import parse_responses
from ladderlake.operators.claims import CLAIMS, check_insights
from ladderlake.operators.prompts import curation_prompt
from ladderlake.operators.recordings import replay_calls
from ladderlake.plans import tables
from ladderlake.plans.curation.jobs import CurationReport, curate, request_curation
from ladderlake.plans.dashboard.jobs import refresh_dashboard
from ladderlake.plans.silver.jobs import store_panel
from ladderlake.runtime import create_small_df
from ladderlake.schema import PANEL_COLUMNS, RECORDING_SCHEMA, REQUEST_SCHEMA
from ladderlake.sources.model_endpoint import ChatEndpoint
from tests.support import (
    day,
    make_panel_df,
    make_response,
    make_responses_df,
    collect_sorted,
)

PANEL = [(2015, "A", 1, 7.0), (2019, "A", 2, 6.0), (2019, "B", 1, 8.0)]


def test_empty_panel_produces_one_prompt(spark):
    panel = make_panel_df(spark, [])
    (row,) = curation_prompt(panel).collect()
    assert row[:4] == ([], [], [], []) and "JSON" in row.prompt
    assert (
        movers.select_notable_countries(panel).isEmpty()
        and marts.year_summary(panel).isEmpty()
    )


def test_request_sets_max_tokens_timeout_and_auth_header(monkeypatch):
    sent_requests = []

    def fake_send(request, timeout):
        sent_requests.append(
            (json.loads(request.data), request.get_header("Authorization"), timeout)
        )
        return b'{"choices": [{"message": {"content": "Hello"}}]}'

    monkeypatch.setenv("MODEL_TOKEN", "made-up-token")
    assert (
        ChatEndpoint(
            "small", "https://model.invalid", "MODEL_TOKEN", send=fake_send
        ).ask("Hi")
        == "Hello"
    )
    expected_body = {
        "model": "small",
        "max_tokens": 900,
        "messages": [{"role": "user", "content": "Hi"}],
    }
    assert sent_requests == [(expected_body, "Bearer made-up-token", 120)]


def test_retries_only_transient_errors_up_to_limit():
    def ask_with_failures(*statuses: int) -> str:
        failures = list(statuses)

        def fake_send(request, timeout):
            if failures:
                raise HTTPError(request.full_url, failures.pop(0), "Failed", {}, None)
            return b'{"choices": [{"message": {"content": "Hello"}}]}'

        return ChatEndpoint(
            "small", "https://model.invalid", send=fake_send, retry_pauses=(0, 0)
        ).ask("Hi")

    assert ask_with_failures(429, 503) == "Hello"
    for statuses in ([401], [429, 429, 503]):
        with pytest.raises(HTTPError, match=str(statuses[-1])):
            ask_with_failures(*statuses)


def test_call_log_includes_failures_and_feeds_curation(spark, lake):
    def send_success(request, timeout):
        content = '```json\n{"important_countries": ["B"]}\n```'
        return json.dumps({"choices": [{"message": {"content": content}}]}).encode()

    def raise_timeout(request, timeout):
        raise TimeoutError("timed out")

    senders = {
        "good": send_success,
        "slow": raise_timeout,
        "odd": lambda request, timeout: b"{}",
    }
    endpoints = [
        ChatEndpoint(model, "https://model.invalid", send=send)
        for model, send in senders.items()
    ]
    panel = store_panel(lake, make_panel_df(spark, PANEL))
    request_curation(lake, panel, endpoints[:1])
    log_df = request_curation(lake, panel, endpoints[1:])
    assert collect_sorted(log_df, "llm_model", "error") == [
        ("good", None),
        ("odd", "ValueError: The endpoint's reply holds no message"),
        ("slow", "TimeoutError: timed out"),
    ]
    assert curate(lake, log_df) == CurationReport(
        curated_rows=1, curated_countries=1, insights=0, unusable_responses=2
    )


def test_replay_uses_latest_recording_and_enforces_limits(spark, either_plans):
    def make_body(content) -> str:
        return json.dumps({"choices": [{"message": {"content": content}}]})

    calls_by_prompt = {
        "again": [
            (900, day(1), 120_000, 200, make_body("New")),
            (900, day(0), 1, 200, make_body("Old")),
        ],
        "slow": [(900, day(0), 120_001, 200, make_body("Late"))],
        "cut": [(900, day(0), 1, None, None)],
        "busy": [(900, day(0), 1, 503, make_body("Sound"))],
        "odd": [(900, day(0), 1, 200, make_body(7))],
        "longer": [(2000, day(0), 1, 200, make_body("Long"))],
    }
    rows = [
        (prompt, *call) for prompt, calls in calls_by_prompt.items() for call in calls
    ]
    recordings = create_small_df(
        spark, [(index, "m", *row) for index, row in enumerate(rows)], RECORDING_SCHEMA
    )
    requests = create_small_df(
        spark,
        [(n, "m", day(0), prompt) for n, prompt in enumerate(calls_by_prompt)],
        REQUEST_SCHEMA,
    )
    assert [
        row[1:]
        for row in collect_sorted(
            replay_calls(requests, recordings), "response_id", "outcome", "raw"
        )
    ] == [
        ("ok", "New"),
        *(
            (outcome, None)
            for outcome in (
                "timed_out",
                "connection_lost",
                "http_error",
                "no_message",
                "not_recorded",
            )
        ),
    ]


def test_invalid_response_raises_only_with_fail_fast(spark):
    responses = make_responses_df(
        spark,
        make_response(1, "m", 0),
        (2, "m", day(0), '{"a": 1} {"b": 2}'),
        (3, "m", day(0), None),
    )
    assert collect_sorted(parse_responses(responses), "status") == [
        ("bad_json",),
        ("no_object",),
        ("ok",),
    ]
    with pytest.raises(Exception, match="Response [23] holds no usable JSON object"):
        parse_responses(responses, fail_fast=True).collect()


def test_curation_overwrites_previous_output_even_with_empty_selection(spark, lake):
    store_panel(lake, make_panel_df(spark, PANEL))
    responses = [
        make_response(1, "m", 0, ["A", "A", "a", None], ["One", "Two"]),
        (2, "m", day(1), "I cannot help with that."),
    ]
    assert curate(lake, make_responses_df(spark, *responses)) == CurationReport(
        2, 1, 2, 1
    )
    dashboard_rows = collect_sorted(refresh_dashboard(lake))
    assert ("m", "top_countries", None, "A", 6.5) in dashboard_rows
    assert collect_sorted(refresh_dashboard(lake)) == dashboard_rows

    assert curate(
        lake,
        make_responses_df(spark, *responses, make_response(3, "m", 2, ["Nowhere"])),
    ) == CurationReport(0, 0, 0, 1)
    assert lake.read(tables.CURATED).columns == [*PANEL_COLUMNS, "selected_by"]
    assert collect_sorted(refresh_dashboard(lake)) == [("m", "count", None, None, 0.0)]


# Scores correlate positively with income. "Riser" and "Bo and Co, Isle" trend up together; "Faller" trends down.
HISTORIES = {
    "Riser": [
        (2015, 40, 5.0, 1.0, 0.9),
        (2016, 30, 5.5, 1.2, 0.5),
        (2019, 10, 6.0, 1.5, 0.9),
    ],
    "Bo and Co, Isle": [
        (2015, 50, 4.0, 0.6, 0.2),
        (2016, 35, 5.0, 0.7, 0.9),
        (2019, 11, 5.9, 1.1, 0.2),
    ],
    "Faller": [
        (2015, 1, 7.0, 1.9, 0.4),
        (2016, 2, 5.5, 1.0, 0.4),
        (2019, 61, 4.1, 0.5, 0.3),
    ],
    "Rock": [
        (2015, 2, 6.0, 1.4, 0.1),
        (2016, 1, 6.1, 1.4, 0.8),
        (2019, 1, 6.2, 1.5, 0.1),
    ],
}
INCOME_CORRELATION = correlation(
    *zip(*(row[2:4] for history in HISTORIES.values() for row in history))
)
EXPECTED_VERDICTS = {
    "Riser climbed 30 places between 2015 and 2019.": ("rank_rise", 30, "supported"),
    "Riser climbed 90 places between 2015 and 2019.": ("rank_rise", 30, "contradicted"),
    "Riser climbed 30 places between 2017 and 2019.": ("rank_rise", None, "no_data"),
    "Nowhere climbed 3 places between 2015 and 2019.": (
        "rank_rise",
        None,
        "unknown_country",
    ),
    "Faller slid 60 places after 2015, mostly on income.": (
        "rank_fall",
        60,
        "supported",
    ),
    "Faller slid 60 places after 2015, mostly on social support.": (
        "rank_fall",
        60,
        "contradicted",
    ),
    'A "quiet riser": Riser gained 0.5 on income.': ("factor_rise", 0.5, "supported"),
    "Riser gained 0.5 on health.": ("factor_rise", None, "no_data"),
    "Watch Faller:\nincome fell by 1.4.": ("factor_fall", 1.4, "supported"),
    "Watch Riser: income fell by 0.5.": ("factor_fall", -0.5, "contradicted"),
    "Rock → steady since 2015 📈": ("steady_score", 0.2, "supported"),
    "Riser has been steady since 2016.": ("steady_score", 0.5, "contradicted"),
    "In 2015, Faller led its neighbours on income.": ("regional_lead", 0, "supported"),
    "In 2015, Rock led its region on income.": ("regional_lead", 0.5, "contradicted"),
    "Bo and Co, Isle and Riser score alike although their income differs by 0.4.": (
        "alike_scores",
        0.4,
        "supported",
    ),
    "Riser and Faller score alike although their income differs by 1.": (
        "alike_scores",
        1,
        "contradicted",
    ),
    "The gap from Rock to Riser narrowed to 0.2 points.": (
        "narrower_gap",
        0.2,
        "supported",
    ),
    "The gap from Rock to Faller narrowed to 2.1 points.": (
        "narrower_gap",
        2.1,
        "contradicted",
    ),
    "The group {Riser, Bo and Co, Isle} moves together.": (
        "joint_movement",
        1,
        "supported",
    ),
    "The group {Riser, Faller} moves together.": ("joint_movement", 0, "contradicted"),
    "High scores go with strong income.": (
        "factor_link",
        round(INCOME_CORRELATION, 3),
        "supported",
    ),
    "Money alone does not explain the ranking.": (
        "factor_not_enough",
        round(INCOME_CORRELATION**2, 3),
        "contradicted",
    ),
    "Average scores stayed nearly flat over the five years.": (
        "flat_average",
        0.05,
        "supported",
    ),
    "The leading group barely changed after 2015.": (
        "stable_leaders",
        0.5,
        "contradicted",
    ),
    "Rock ranked first in 2019.": ("rank_level", 1, "supported"),
    "Faller fell 2 places between 2015 and 2019.": ("rank_fall", 60, "contradicted"),
    "Notably, Riser climbed 30 places between 2015 and 2019.": (
        "rank_rise",
        30,
        "supported",
    ),
    "Riser climbed 29 places between 2015 and 2019.": ("rank_rise", 30, "contradicted"),
    "Between 2015 and 2019 Riser advanced by about 29 positions.": (
        "rank_rise",
        30,
        "supported",
    ),
    "In 2016, Faller slipped one spot.": ("rank_fall", 1, "supported"),
    "Faller ranked 60 places higher in 2015 than in 2019.": (
        "rank_rise",
        60,
        "supported",
    ),
    "Faller has tumbled since 2016!": ("rank_fall", 59, "supported"),
    "Faller dropped 2,019 places after 2015.": ("rank_fall", 60, "contradicted"),
    "Faller dropped 2019 places after 2016.": ("rank_fall", 59, "contradicted"),
    "The 2016 list has Bo and Co, Isle at #35.": ("rank_level", 35, "supported"),
    "It was 61st place for Faller in 2019, which few foresaw.": (
        "rank_level",
        61,
        "supported",
    ),
    "Rock held rank 2016 in 2015.": ("rank_level", 2, "contradicted"),
    "Rock ranked 3rd in 2018.": ("rank_level", None, "no_data"),
    "North Rock ranked first in 2019.": ("rank_level", None, "unknown_country"),
    "In 2019, Rocky ranked first.": ("rank_level", None, "unknown_country"),
    "Rock's happiness score stood at 6.1 in 2016.": ("score_level", 6.1, "supported"),
    "With 6.3 points in 2019, Rock did well.": ("score_level", 6.2, "contradicted"),
    "Since 2015, the overall score of Riser is up 1.0.": ("score_rise", 1, "supported"),
    "Faller scored 1.4 lower in 2019 than in 2016.": ("score_fall", 1.4, "supported"),
    "GDP per capita in Riser was 1.20 in 2016.": ("factor_level", 1.2, "supported"),
    "Social support in Rock grew by 0.7 from 2015 to 2016.": (
        "factor_rise",
        0.7,
        "supported",
    ),
    "Rock ranked above Faller in 2015.": ("ahead", -1, "contradicted"),
    "Faller scored 1.0 more than Rock in 2015.": ("ahead", 1, "supported"),
    "In 2019 Bo and Co, Isle finished 1 place behind Riser.": (
        "behind",
        1,
        "supported",
    ),
    "Rock trailed Nowhere in 2019.": ("behind", None, "unknown_country"),
    "Across all countries, income averaged 1.225 in 2015.": (
        "mean_level",
        1.225,
        "supported",
    ),
    "The mean score of 2016 was 5.6.": ("mean_level", 5.525, "contradicted"),
    "Faller did not climb after 2015.": (None, None, "not_checked"),
    "Riser gained more than 5 places.": (None, None, "not_checked"),
    "Rock deserves a closer look.": (None, None, "not_checked"),
    "": (None, None, "not_checked"),
    "Happiness is a journey.": (None, None, "not_checked"),
    None: (None, None, "not_checked"),
}


def test_fact_check_returns_expected_verdict_for_each_claim_type(spark, either_plans):
    rows = [
        (year, country, *values)
        for country, history in HISTORIES.items()
        for year, *values in history
    ]
    panel = make_panel_df(spark, rows).selectExpr("*", "'North' AS region")
    insights = [
        (response_id, rank, text)
        for response_id in (1, 2)
        for rank, text in enumerate(EXPECTED_VERDICTS)
    ]
    verdicts_df = check_insights(
        create_small_df(
            spark, insights, "response_id bigint, rank bigint, insight string"
        ),
        panel,
    )
    actual = collect_sorted(
        verdicts_df, "response_id", "rank", "insight", "claim", "measured", "verdict"
    )
    assert actual == [
        (*insight, *EXPECTED_VERDICTS[insight[2]]) for insight in insights
    ]
    assert {claim for claim, _, _ in EXPECTED_VERDICTS.values()} > set(CLAIMS)
