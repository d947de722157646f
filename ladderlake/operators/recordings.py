"""Replay recorded model calls for offline or reproducible runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, struct

from ladderlake.functions.columns import evaluate_once
from ladderlake.functions.json import parse_wrapped_json, unwrap_strict_json
from ladderlake.operators.joins import lookup_join
from ladderlake.runtime import materialize
from ladderlake.sources.model_endpoint import MAX_TOKENS, TIMEOUT_SECONDS

_CALL_KEY = ("llm_model", "prompt_digest")


def _with_prompt_digest(calls: DataFrame) -> DataFrame:
    return calls.withColumn("prompt_digest", sha2("prompt", 256)).drop("prompt")


def _get_latest_outcomes(recordings: DataFrame, timeout_seconds: float) -> DataFrame:
    """Return the outcome the client would have reported for the latest recording of each model and prompt."""
    latest_recording = F.max(
        struct("recorded_at", "reply_id", "elapsed_ms", "http_status", "body")
    ).alias("newest")
    outcome_expr = f"""
        CASE WHEN elapsed_ms > {1000 * timeout_seconds} THEN 'timed_out'
             WHEN http_status IS NULL THEN 'connection_lost'
             WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
             WHEN schema_of_variant(message) = 'STRING' THEN 'ok'
             ELSE 'no_message'
        END"""
    return (
        _with_prompt_digest(recordings)
        .groupBy(*_CALL_KEY)
        .agg(latest_recording)
        .select(*_CALL_KEY, "newest.*")
        .withColumn("sealed", evaluate_once(parse_wrapped_json("body")))
        .withColumn("reply", unwrap_strict_json("body", "sealed"))
        .selectExpr(
            "*",
            "try_variant_get(reply, '$.choices[0].message.content') AS message",
            f"{outcome_expr} AS outcome",
        )
        .selectExpr(
            *_CALL_KEY,
            "outcome",
            "reply_id",
            "http_status",
            f"least(elapsed_ms, BIGINT({1000 * timeout_seconds})) AS waited_ms",
            "IF(outcome = 'ok', STRING(message), NULL) AS raw",
        )
    )


def replay_calls(
    requests: DataFrame,
    recordings: DataFrame,
    max_tokens: int = MAX_TOKENS,
    timeout_seconds: float = TIMEOUT_SECONDS,
) -> DataFrame:
    """Return one log entry per request, using the latest recording with the same model, prompt and token limit.

    On success, `outcome` is `ok` and `raw` holds the model's text. Otherwise `outcome` is `not_recorded`, `timed_out`,
    `connection_lost`, `http_error` or `no_message`. Entries use the request ID as `response_id` and feed into curation
    like logged responses. Prompts are shuffled as digests, and each reply is parsed once however many requests match it.
    """
    outcomes = materialize(
        _get_latest_outcomes(
            recordings.filter(col("max_tokens") == max_tokens), timeout_seconds
        )
    )
    return lookup_join(
        _with_prompt_digest(requests), outcomes, _CALL_KEY, ["request_id"], "left"
    ).selectExpr(
        "request_id AS response_id",
        "llm_model",
        "timestampadd(MILLISECOND, coalesce(waited_ms, 0), requested_at) AS answered_at",
        "raw",
        "coalesce(outcome, 'not_recorded') AS outcome",
        "reply_id",
        "http_status",
    )
