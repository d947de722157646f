"""Command-line interface with one subcommand per lakehouse job, plus `query` to run a single query."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ladderlake.catalog import QUERIES
from ladderlake.plans.analysis.jobs import ANALYSES, publish_analyses
from ladderlake.plans.corrections.jobs import (
    merge_and_refresh,
    restate_year,
    apply_pending_changes,
)
from ladderlake.plans.curation.jobs import curate, request_curation
from ladderlake.plans.dashboard.jobs import refresh_dashboard
from ladderlake.plans.gold.jobs import rebuild_marts
from ladderlake.plans.medallion.jobs import (
    summarize_layers,
    run_from_csv_folder,
    run_from_raw_tables,
    run_medallion,
)
from ladderlake.plans.silver.jobs import read_current_panel
from ladderlake.plans.tables import MODEL_CALLS
from ladderlake.runtime import build_session
from ladderlake.schema import DELIVERY_SCHEMA, RESPONSE_SCHEMA, YEARS, get_raw_schema
from ladderlake.sources.inputs import (
    get_published_aliases,
    read_aliases,
    read_deliveries,
    read_raw_tables,
    read_responses,
)
from ladderlake.sources.lakehouse import LAYERS, Lakehouse
from ladderlake.sources.model_endpoint import ChatEndpoint
from ladderlake.streaming import jobs as streaming
from ladderlake.streaming.replay import read_parquet_stream, await_queries


def _build_lakehouse(spark: SparkSession, args: Namespace) -> Lakehouse:
    lake = Lakehouse(
        spark,
        args.root,
        args.bronze,
        args.silver,
        args.gold,
        args.landing_dir,
        args.shards,
        args.catalog,
    )
    lake.set_up()
    return lake


def _load_aliases(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_aliases(spark, args.data) if args.data else get_published_aliases(spark)


def _load_files(spark: SparkSession, args: Namespace) -> None:
    """Land the delivered files, and rebuild bronze, silver and the marts from all landed files."""
    lake = _build_lakehouse(spark, args)
    run_medallion(
        lake,
        read_deliveries(spark, args.data),
        read_aliases(spark, args.data),
        args.run_id,
    )
    summarize_layers(lake).orderBy("year").show()


def _load_tables(spark: SparkSession, args: Namespace) -> None:
    """Rebuild bronze, silver and the marts from the raw tables in a data folder."""
    lake = _build_lakehouse(spark, args)
    run_from_raw_tables(
        lake, read_raw_tables(spark, args.data), read_aliases(spark, args.data)
    )
    summarize_layers(lake).orderBy("year").show()


def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Rebuild bronze, silver and the marts from a folder with one CSV file per year."""
    lake = _build_lakehouse(spark, args)
    run_from_csv_folder(
        lake, args.folder, _load_aliases(spark, args), args.infer_types, args.multi_line
    )
    summarize_layers(lake).orderBy("year").show()


def _apply_corrections(spark: SparkSession, args: Namespace) -> None:
    """Merge delivered corrections into the panel and update the marts."""
    lake = _build_lakehouse(spark, args)
    report_df = merge_and_refresh(
        lake, read_deliveries(spark, args.data), read_aliases(spark, args.data)
    )
    report_df.orderBy("year").show()


def _restate_year(spark: SparkSession, args: Namespace) -> None:
    """Overwrite one year of the panel from its delivered files, and rebuild the marts."""
    lake = _build_lakehouse(spark, args)
    restate_year(
        lake,
        args.year,
        read_deliveries(spark, args.data),
        read_aliases(spark, args.data),
    )
    rebuild_marts(lake)


def _prompt_model(spark: SparkSession, args: Namespace) -> None:
    """Send the panel's curation prompt to a model and log the response."""
    lake = _build_lakehouse(spark, args)
    calls_df = request_curation(
        lake,
        read_current_panel(lake),
        [ChatEndpoint(args.model, args.url, args.token_variable)],
    )
    calls_df.orderBy("answered_at", ascending=False).show(
        1, truncate=500, vertical=True
    )


def _curate(spark: SparkSession, args: Namespace) -> None:
    """Curate the panel using each model's latest response, and refresh the dashboard datasets."""
    lake = _build_lakehouse(spark, args)
    curate(
        lake, read_responses(spark, args.data) if args.data else lake.read(MODEL_CALLS)
    )
    refresh_dashboard(lake)


def _analyse(spark: SparkSession, args: Namespace) -> None:
    """Run analyses on the stored panel, and write each result to the gold table analysis_<name>."""
    publish_analyses(_build_lakehouse(spark, args), args.names)


def _stream_files(spark: SparkSession, args: Namespace) -> None:
    """Append rows from the delivered files in the inbox to bronze, ingesting each file once."""
    deliveries = read_parquet_stream(spark, args.inbox, DELIVERY_SCHEMA)
    await_queries(
        streaming.ingest_files(_build_lakehouse(spark, args), deliveries, args.every)
    )


def _stream_panel(spark: SparkSession, args: Namespace) -> None:
    """Upsert raw rows from the inbox's raw_<year> folders into the panel."""
    raw_streams = {
        year: read_parquet_stream(
            spark, f"{args.inbox}/raw_{year}", get_raw_schema(year)
        )
        for year in YEARS
    }
    lake = _build_lakehouse(spark, args)
    await_queries(
        streaming.upsert_panel_stream(
            lake, raw_streams, _load_aliases(spark, args), args.every
        )
    )
    apply_pending_changes(lake)


def _stream_top_ten(spark: SparkSession, args: Namespace) -> None:
    """Merge corrections from the inbox into the panel, the top ten and the other marts."""
    lake = _build_lakehouse(spark, args)
    deliveries = read_parquet_stream(spark, args.inbox, DELIVERY_SCHEMA)
    await_queries(
        streaming.upsert_top_ten_stream(
            lake, deliveries, _load_aliases(spark, args), args.every
        )
    )
    apply_pending_changes(lake)


def _stream_answers(spark: SparkSession, args: Namespace) -> None:
    """Update each model's selection and the daily counts from the responses in the inbox."""
    lake = _build_lakehouse(spark, args)
    responses = read_parquet_stream(spark, args.inbox, RESPONSE_SCHEMA)
    selection_queries = streaming.upsert_selections_stream(
        lake, responses, every=args.every
    )
    await_queries(
        [
            *selection_queries,
            *streaming.count_daily_responses(lake, responses, args.every),
        ]
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run one query on a data folder, and show the result or write it as Parquet."""
    result_df = QUERIES[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    lake_opts = argparse.ArgumentParser(add_help=False)
    lake_opts.add_argument(
        "--root",
        required=True,
        help="folder of the lakehouse, on storage that all executors share",
    )
    lake_opts.add_argument(
        "--catalog", help="catalog of the layers (default: the session's current one)"
    )
    for layer in LAYERS:
        lake_opts.add_argument(
            f"--{layer}", default=layer, help=f"namespace of the {layer} layer"
        )
    lake_opts.add_argument(
        "--landing-dir", help="landing folder (default: below the root)"
    )
    lake_opts.add_argument(
        "--shards",
        type=int,
        default=1,
        help="partitions per year of a newly written panel",
    )
    data_opts = argparse.ArgumentParser(add_help=False)
    data_opts.add_argument("--data", required=True, help="folder of the input tables")
    alias_opts = argparse.ArgumentParser(add_help=False)
    alias_opts.add_argument(
        "--data", help="folder with an alias table (default: the built-in aliases)"
    )
    stream_opts = argparse.ArgumentParser(add_help=False)
    stream_opts.add_argument(
        "inbox", help="folder in which new input rows appear as Parquet files"
    )
    stream_opts.add_argument(
        "--every",
        help='keep running at this interval, such as "5 minutes" (default: catch up once)',
    )

    parser = argparse.ArgumentParser(
        prog="ladderlake", description="Jobs and queries on yearly happiness rankings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("load-files", _load_files, lake_opts, data_opts).add_argument(
        "--run-id", help="give it again to resume the run"
    )
    add_command("load-tables", _load_tables, lake_opts, data_opts)
    csv_parser = add_command("load-csv", _load_csv, lake_opts, alias_opts)
    csv_parser.add_argument("folder", help="folder with 2015.csv and so on")
    csv_parser.add_argument(
        "--infer-types",
        action="store_true",
        help="give bronze typed columns instead of text",
    )
    csv_parser.add_argument(
        "--multi-line",
        action="store_true",
        help="allow line breaks in fields; files are not split",
    )
    add_command("correct", _apply_corrections, lake_opts, data_opts)
    add_command("restate", _restate_year, lake_opts, data_opts).add_argument(
        "year", type=int
    )
    ask_parser = add_command("ask", _prompt_model, lake_opts)
    ask_parser.add_argument("--model", required=True)
    ask_parser.add_argument("--url", required=True, help="chat-completions URL")
    ask_parser.add_argument(
        "--token-variable",
        help="environment variable of the executors that holds the bearer token",
    )
    add_command("curate", _curate, lake_opts).add_argument(
        "--data", help="folder with a response log (default: that of `ask`)"
    )
    analyse_parser = add_command("analyse", _analyse, lake_opts)
    analyse_parser.add_argument(
        "names", nargs="+", choices=ANALYSES, metavar="name", help=", ".join(ANALYSES)
    )
    add_command("watch-files", _stream_files, lake_opts, stream_opts)
    add_command("watch-panel", _stream_panel, lake_opts, stream_opts, alias_opts)
    add_command("watch-top-ten", _stream_top_ten, lake_opts, stream_opts, alias_opts)
    add_command("watch-answers", _stream_answers, lake_opts, stream_opts)
    query_parser = add_command("query", _run_query, data_opts)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    query_parser.add_argument("--output", help="new folder for the result as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ladderlake").setLevel(logging.INFO)
    args.action(build_session(), args)
