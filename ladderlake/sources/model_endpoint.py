"""Client for sending prompts to a chat-completions endpoint from Spark tasks."""

import json
import os
import sys
import time
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, shiftrightunsigned, xxhash64

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_TOKENS = 900
TIMEOUT_SECONDS = 120

_CALL_SCHEMA = "response_id bigint, llm_model string, answered_at timestamp_ntz, raw string, error string"
# HTTP statuses that indicate rate limiting or a transient server error.
_RETRYABLE_STATUSES = (429, 500, 502, 503, 504)


def send_over_http(request: urllib.request.Request, timeout: float) -> bytes:
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return response.read()


@dataclass(frozen=True)
class ChatEndpoint:
    """A model served at a chat-completions URL.

    `token_variable` names the executor environment variable that holds the bearer token, so the token itself
    never appears in a query plan or a log. `send` overrides the HTTP transport, for example to sign requests.
    `retry_pauses` lists the backoff delays, in seconds, for requests that fail with a retryable status.
    """

    model: str
    url: str
    token_variable: str | None = None
    max_tokens: int = MAX_TOKENS
    timeout_seconds: float = TIMEOUT_SECONDS
    send: Callable[[urllib.request.Request, float], bytes] = send_over_http
    retry_pauses: Sequence[float] = (2, 10, 30)

    def _reply_to(self, request: urllib.request.Request) -> bytes:
        for delay in self.retry_pauses:
            try:
                return self.send(request, self.timeout_seconds)
            except HTTPError as error:
                if error.code not in _RETRYABLE_STATUSES:
                    raise
            time.sleep(delay)
        return self.send(request, self.timeout_seconds)

    def ask(self, prompt: str) -> str:
        """Send a prompt and return the model's completion text."""
        messages = [{"role": "user", "content": prompt}]
        payload = {
            "model": self.model,
            "max_tokens": self.max_tokens,
            "messages": messages,
        }
        request = urllib.request.Request(
            self.url, json.dumps(payload).encode(), {"Content-Type": "application/json"}
        )
        if self.token_variable:
            request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.token_variable].strip()}"
            )
        match json.loads(self._reply_to(request)):
            case {"choices": [{"message": {"content": str(text)}}, *_]}:
                return text
        raise ValueError("The endpoint's reply holds no message")


def _call_endpoints(
    endpoints: Sequence[ChatEndpoint], batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for response_id, endpoint_index, prompt in batch.itertuples(index=False):
            endpoint = endpoints[endpoint_index]
            completion = None
            error_message = None
            try:
                completion = endpoint.ask(prompt)
            except (OSError, HTTPException, ValueError) as error:
                error_message = f"{type(error).__name__}: {error}"
            entry = (
                response_id,
                endpoint.model,
                datetime.now(UTC).replace(tzinfo=None),
                completion,
                error_message,
            )
            yield pd.DataFrame(
                [entry],
                columns=["response_id", "llm_model", "answered_at", "raw", "error"],
            )


def call_models(
    prompts_df: DataFrame,
    endpoints: Sequence[ChatEndpoint],
    run: str,
    parallelism: int = 4,
) -> DataFrame:
    """Send each distinct `prompt` to every endpoint and return one log entry per call.

    A failed call has a null `raw` and a message in `error`. The calls run every time the result is evaluated, so
    write it once and read it back. `response_id` is derived from `run`, the model and the prompt, so a retried task
    produces the same ids instead of additional entries.
    """
    model = lit([endpoint.model for endpoint in endpoints])[col("endpoint")]
    calls_df = prompts_df.select(
        "prompt", explode(lit(list(range(len(endpoints))))).alias("endpoint")
    ).distinct()
    response_id = shiftrightunsigned(xxhash64(lit(run), "endpoint", model, "prompt"), 1)
    return (
        calls_df.select(response_id.alias("response_id"), "endpoint", "prompt")
        .repartition(parallelism, "response_id")
        .mapInPandas(partial(_call_endpoints, endpoints), _CALL_SCHEMA)
    )
