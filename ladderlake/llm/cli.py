"""Run a corpus operator on a Parquet table and write the result to a new one."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ladderlake.llm import byte_bpe, mixing, quality, token_counts
from ladderlake.llm.corpus import repartition_if_small
from ladderlake.llm.fingerprints import Sketcher, with_sketches
from ladderlake.llm.lines import drop_repeated_lines
from ladderlake.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from ladderlake.llm.substrings import remove_repeated_passages
from ladderlake.llm.suffixes import remove_repeated_bytes
from ladderlake.llm.toxicity import score_toxicity, train_toxicity
from ladderlake.runtime import build_session


def _compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Compute each document's quality metrics, failed rules and prose policy result."""
    return quality.apply_policy(quality.compute_quality_metrics(docs))


def _ablate(ledger: DataFrame) -> DataFrame:
    """Count the documents that each rule drops, using stored quality metrics from the ledger command."""
    return quality.rule_ablations(ledger)


def _filter(docs: DataFrame) -> DataFrame:
    """Keep documents that pass the prose quality policy."""
    return quality.filter_by_policy(docs)


def _dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Drop lines that duplicate an earlier line, and documents with only such lines."""
    return drop_repeated_lines(docs, max_edits)


def _dedup_documents(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words, percent))


def _dedup_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Add a copy of each text without the passages that appear in an earlier document."""
    return remove_repeated_passages(docs, min_words)


def _dedup_bytes(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Add each text's bytes with all occurrences of duplicated byte sequences removed."""
    return remove_repeated_bytes(docs, min_bytes)


def _sketch(
    docs: DataFrame, shingle_words: int = 5, fraction: float = 1 / 8
) -> DataFrame:
    """Add a mergeable sketch of each text."""
    return with_sketches(docs, Sketcher(shingle_words, fraction))


def _toxicity(docs: DataFrame, labels: str, threshold: float = 0.3) -> DataFrame:
    """Train on a Parquet table of (doc_id, toxic) labels, and add each text's toxicity score and flagged sentences."""
    return score_toxicity(
        docs, train_toxicity(docs, docs.sparkSession.read.parquet(labels)), threshold
    )


def _mix(
    docs: DataFrame,
    schedules: str,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Mix documents into training order using a JSON Lines file of (source, weights), and add their position."""
    weights_df = docs.sparkSession.read.json(
        schedules, "source string, weights array<double>", mode="FAILFAST"
    )
    return mixing.plan_mix(
        mixing.compute_document_sizes(docs), weights_df, volume, max_epochs, seed
    ).in_training_order(docs, "position")


def _encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode each text into token ids using a BPE rank file."""
    return byte_bpe.encode(docs, byte_bpe.load_codec(vocabulary))


def _decode(rows: DataFrame, vocabulary: str) -> DataFrame:
    """Decode each row's token ids into text using a BPE rank file."""
    return byte_bpe.decode(rows, byte_bpe.load_codec(vocabulary))


def _count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add each text's token count using the JSON file of a tokenizer with end-of-word markers."""
    return token_counts.count_tokens(docs, token_counts.load_counter(vocabulary))


# Each command's options are derived from its function's parameters, excluding the input DataFrame.
COMMANDS = {
    "ledger": _compute_quality_metrics,
    "ablate": _ablate,
    "filter": _filter,
    "dedup-lines": _dedup_lines,
    "dedup-documents": _dedup_documents,
    "dedup-passages": _dedup_passages,
    "dedup-bytes": _dedup_bytes,
    "sketch": _sketch,
    "toxicity": _toxicity,
    "mix": _mix,
    "encode": _encode,
    "decode": _decode,
    "count-tokens": _count_tokens,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m ladderlake.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("input", help="a Parquet table")
        subparser.add_argument("output", help="a folder that does not exist yet")
        for param in list(inspect.signature(job).parameters.values())[1:]:
            optional_kwargs = {"default": param.default, "help": "default: %(default)s"}
            kwargs = (
                {"required": True} if param.default is param.empty else optional_kwargs
            )
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", type=param.annotation, **kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = COMMANDS[options.pop("command")]
    input_path = options.pop("input")
    output_path = options.pop("output")
    job(
        repartition_if_small(build_session().read.parquet(input_path)), **options
    ).write.parquet(output_path)
