"""Streaming jobs. Each takes streaming DataFrames, starts its queries and returns them.

Checkpoints are stored under the lakehouse root, so a job resumes where it stopped. Every micro-batch is either
committed by Spark's file sink or merged idempotently, so no row is lost or duplicated. `every` is the trigger
interval, such as "5 minutes". Without it, a job processes the available data and stops.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import nullcontext
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ladderlake.operators import answers, corrections, picks
from ladderlake.operators.conform import conform
from ladderlake.operators.deliveries import (
    delivered_reports,
    inspect_files,
    get_rejected_files,
)
from ladderlake.operators.panel import build_panel
from ladderlake.plans import tables
from ladderlake.plans.corrections.jobs import (
    delivered_corrections,
    apply_pending_changes,
)
from ladderlake.plans.gold.jobs import rebuild_marts
from ladderlake.plans.silver.jobs import record_changes, read_current_panel
from ladderlake.runtime import staged
from ladderlake.sources.lakehouse import Lakehouse, Table

# Streams compact the panel once pending changes reach this fraction of its size, which bounds write amplification.
COMPACTION_THRESHOLD = 0.2


def _build_stream_writer(
    lake: Lakehouse, table: Table, stream_df: DataFrame, every: str | None
) -> DataStreamWriter:
    checkpoint_dir = lake.folder / "progress" / table.layer / table.name
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir.uri)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def _apply_batches(
    lake: Lakehouse,
    table: Table,
    stream_df: DataFrame,
    every: str | None,
    changes_of: Callable[[DataFrame], DataFrame],
    apply: Callable[[DataFrame], None],
    needs_staging: Callable[[], bool] = lambda: True,
) -> list[StreamingQuery]:
    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        transformed_df = changes_of(batch_df)
        with (
            staged(lake.spark, transformed_df)
            if needs_staging()
            else nullcontext(transformed_df)
        ) as changes_df:
            apply(changes_df)

    return [
        _build_stream_writer(lake, table, stream_df, every)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    ]


def ingest_files(
    lake: Lakehouse, deliveries: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Append rows from accepted files to the raw reports table, and record rejected files in a separate table."""
    files_df = inspect_files(deliveries)
    outputs = {
        tables.RAW_REPORTS: delivered_reports(files_df).drop("arrived_at"),
        tables.REFUSED_STREAMED_FILES: get_rejected_files(files_df),
    }
    queries = []
    for table, output_df in outputs.items():
        writer = _build_stream_writer(lake, table, output_df, every)
        queries.append(
            writer.toTable(
                lake.full_name(table), "parquet", path=lake.location(table).uri
            )
        )
        lake.describe(table)
    return queries


def upsert_panel_stream(
    lake: Lakehouse,
    raw_tables: Mapping[int, DataFrame],
    aliases: DataFrame,
    every: str | None = None,
    fold_above: float = COMPACTION_THRESHOLD,
) -> list[StreamingQuery]:
    """Upsert raw rows into the stored panel, replacing only lower-priority rows that no delivery has corrected.

    The panel itself is the only state, so a higher-priority row is applied however late it arrives. Existing marts
    are updated as described in `apply_pending_changes`.
    """

    def build_panel_changes(reports_df: DataFrame) -> DataFrame:
        return corrections.with_null_arrival(build_panel(reports_df, aliases))

    def upsert_changes(changes_df: DataFrame) -> None:
        record_changes(lake, changes_df)
        apply_pending_changes(lake, fold_above)

    # The batch that creates the panel is read only once, so it needs no staging.
    has_panel = partial(lake.exists, tables.PANEL)
    return _apply_batches(
        lake,
        tables.PANEL,
        conform(raw_tables),
        every,
        build_panel_changes,
        upsert_changes,
        needs_staging=has_panel,
    )


def upsert_top_ten_stream(
    lake: Lakehouse,
    deliveries: DataFrame,
    aliases: DataFrame,
    every: str | None = None,
    fold_above: float = COMPACTION_THRESHOLD,
) -> list[StreamingQuery]:
    """Merge incoming corrections into the stored panel, and insert, update and delete rows in the top-ten mart.

    Only corrections that supersede the panel's row reach the mart, so an older file never overrides a newer one,
    whether that was loaded by stream or by batch. The mart is built if missing, and other existing marts are updated.
    """

    def upsert_changes(changes_df: DataFrame) -> None:
        record_changes(lake, changes_df)
        apply_pending_changes(lake, fold_above)
        if not lake.exists(tables.TOP_TEN):
            rebuild_marts(lake, [tables.TOP_TEN])

    extract_corrections = partial(delivered_corrections, aliases=aliases)
    return _apply_batches(
        lake, tables.TOP_TEN, deliveries, every, extract_corrections, upsert_changes
    )


def _read_panel_countries(lake: Lakehouse) -> DataFrame:
    """Read the panel's countries, refreshing cached file listings first because other applications also write to it."""
    for table in (tables.PANEL, tables.PANEL_CHANGES):
        lake.refresh(table)
    return read_current_panel(lake).select("country")


def upsert_selections_stream(
    lake: Lakehouse,
    responses: DataFrame,
    countries: DataFrame | None = None,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Replace a model's stored valid picks when a newer usable answer arrives. The state holds one answer per model.

    Picks are validated against `countries` or, by default, against the stored panel at the time the answer arrives.
    """

    def upsert_selections(batch_df: DataFrame) -> None:
        answer_columns = ("response_id", "answered_at")
        known_countries_df = (
            _read_panel_countries(lake) if countries is None else countries
        )
        valid_df = (
            picks.explode_distinct_picks(batch_df)
            .join(known_countries_df, "country")
            .select("llm_model", "country", *answer_columns)
            .distinct()
        )
        # A null-country row acts as a tombstone, so an answer with no valid picks still deletes the previous ones.
        selections_df = valid_df.unionByName(
            batch_df.select("llm_model", *answer_columns), allowMissingColumns=True
        )
        lake.merge(
            tables.SELECTIONS, selections_df, ["llm_model"], keep="country IS NOT NULL"
        )

    latest_answers_df = answers.get_latest_answers(answers.parse_responses(responses))
    return _apply_batches(
        lake,
        tables.SELECTIONS,
        latest_answers_df,
        every,
        lambda batch_df: batch_df,
        upsert_selections,
    )


def count_daily_responses(
    lake: Lakehouse, responses: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain the stored response counts per day, model and status.

    Log entries may be duplicated or arrive weeks late, so there is no watermark and the state holds every response id.
    Use the RocksDB state store, which `build_session` configures.
    """

    def deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Drop duplicates within each batch to limit skew, since Spark deduplicates a stream only after the shuffle."""
        return (batch.drop_duplicates("response_id") for batch in batches)

    outcomes_df = answers.daily_outcomes(answers.parse_responses(responses))
    return _apply_batches(
        lake,
        tables.DAILY_RESPONSES,
        answers.daily_counts(
            outcomes_df.mapInPandas(deduplicate_batches, outcomes_df.schema)
        ),
        every,
        changes_of=lambda counts_df: counts_df,
        apply=lambda counts_df: lake.merge(
            tables.DAILY_RESPONSES, counts_df, ["day", "llm_model"]
        ),
    )
