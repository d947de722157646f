"""Parse the log of raw model responses into structured answers and insights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    format_string,
    raise_error,
    struct,
    transform,
    when,
)

from ladderlake.functions.columns import evaluate_once
from ladderlake.functions.json import (
    list_field,
    extract_object_text,
    parse_wrapped_json,
    unwrap_strict_json,
    text_field,
)
from ladderlake.functions.text import fold_sentence

STATUSES = ("ok", "bad_json", "no_object")
REJECT_COLUMNS = ("response_id", "llm_model", "answered_at", "status", "raw")

_ANSWER_COLUMNS = (
    "answered_at",
    "response_id",
    "status",
    "important_countries",
    "key_insights",
    "reasoning",
)


def parse_responses(responses: DataFrame, fail_fast: bool = False) -> DataFrame:
    """Add `status` and the answer's `important_countries`, `key_insights` and `reasoning` to each log entry.

    The status is `no_object` if the text has no `{...}`, `bad_json` if that is not exactly one strict JSON object,
    and otherwise `ok`. The answer fields are populated only for `ok`. An invalid response fails the job only if
    `fail_fast` is set. Entries are not deduplicated, so this also works on a streaming DataFrame.
    """
    answer = unwrap_strict_json("_span", "_sealed")
    if fail_fast:
        error_message = format_string(
            "Response %d holds no usable JSON object", "response_id"
        )
        answer = coalesce(answer, raise_error(error_message))
    fields = {
        "status": expr(
            "IF(_answer IS NOT NULL, 'ok', IF(_span = '', 'no_object', 'bad_json'))"
        ),
        "important_countries": list_field("_answer", "important_countries"),
        "key_insights": list_field("_answer", "key_insights"),
        "reasoning": text_field("_answer", "reasoning", default="N/A"),
    }
    return (
        responses.withColumn("_span", extract_object_text("raw"))
        .withColumn("_sealed", parse_wrapped_json("_span"))
        .withColumn("_answer", evaluate_once(answer))
        .withColumns(fields)
        .drop("_span", "_sealed", "_answer")
    )


def deduplicate_responses(parsed: DataFrame, *columns: str) -> DataFrame:
    """Return one row per response with `response_id` and `columns`.

    Entries with the same id are exact duplicates, so only the selected columns need to be shuffled.
    """
    return parsed.select("response_id", *columns).distinct()


def valid_answers(parsed: DataFrame, *columns: str) -> DataFrame:
    """Return `response_id` and `columns` for the deduplicated responses with status `ok`."""
    return deduplicate_responses(parsed.filter("status = 'ok'"), *columns)


def invalid_responses(parsed: DataFrame) -> DataFrame:
    """Return the deduplicated responses that failed to parse, with their status and raw text."""
    return parsed.filter("status != 'ok'").select(*REJECT_COLUMNS).distinct()


def get_latest_answers(parsed: DataFrame) -> DataFrame:
    """Return each model's latest valid answer, with the columns of `parsed` except `raw`. Ties go to the highest id."""
    latest = (
        parsed.filter("status = 'ok'")
        .groupBy("llm_model")
        .agg(F.max(struct(*_ANSWER_COLUMNS)).alias("newest"))
    )
    return latest.select("llm_model", "newest.*")


def get_latest_and_invalid(parsed: DataFrame) -> DataFrame:
    """Combine `get_latest_answers` and `invalid_responses` in a single pass. Only invalid rows keep their raw text."""
    is_invalid = col("status") != "ok"
    entry = struct(*_ANSWER_COLUMNS, when(is_invalid, col("raw")).alias("raw"))
    groups = parsed.groupBy("llm_model", when(is_invalid, col("response_id")))
    return groups.agg(F.max(entry).alias("entry")).select("llm_model", "entry.*")


def explode_insights(parsed: DataFrame) -> DataFrame:
    """Return one row per insight of each valid answer, with its 1-based list position as `rank`."""
    return (
        valid_answers(parsed, "llm_model", "key_insights")
        .selectExpr(
            "response_id", "llm_model", "posexplode(key_insights) AS (index, insight)"
        )
        .selectExpr("response_id", "index + 1L AS rank", "insight", "llm_model")
    )


def repeated_insights(parsed: DataFrame) -> DataFrame:
    """Return insights found in multiple answers, ignoring case and spacing, with their counts and first timestamp."""
    sentences = array_distinct(transform("key_insights", fold_sentence))
    return (
        valid_answers(parsed, "llm_model", "answered_at", "key_insights")
        .select("llm_model", "answered_at", explode(sentences).alias("insight"))
        .filter(col("insight") != "")
        .groupBy("insight")
        .agg(
            count("*").alias("n_responses"),
            count_distinct("llm_model").alias("n_models"),
            F.min("answered_at").alias("first_seen"),
        )
        .filter(col("n_responses") > 1)
    )


def daily_outcomes(parsed: DataFrame) -> DataFrame:
    """Return the response id, calendar day, model and status of each log entry."""
    return parsed.select(
        "response_id",
        col("answered_at").cast("date").alias("day"),
        "llm_model",
        "status",
    )


def daily_counts(outcomes: DataFrame) -> DataFrame:
    """Count distinct responses per day and model, in total and by status, from the output of `daily_outcomes`."""
    status_counts = [
        expr(f"count_if(status = '{status}') AS n_{status}") for status in STATUSES
    ]
    responses = outcomes.dropDuplicates(["response_id"])
    return responses.groupBy("day", "llm_model").agg(
        count("*").alias("n_responses"), *status_counts
    )
