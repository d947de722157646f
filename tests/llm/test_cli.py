"""End-to-end tests of the CLI commands on synthetic documents, with Parquet input and output."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from ladderlake.llm.cli import main
from ladderlake.llm.corpus import tokenizer_file
from ladderlake.llm.queries import BYTE_VOCABULARY
from tests.llm.corpora import random_text

TEXTS = [random_text(1, 60), random_text(2, 60), "too short", None]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a command on named tables under `tmp_path` and returns the output rows."""
    docs = pa.table(
        {"doc_id": [1, 2, 3, 4], "text": TEXTS, "source": ["books", "web", "web", None]}
    )
    pq.write_table(docs, tmp_path / "docs")

    def run_command(
        command: str, source: str, target: str, *options: str
    ) -> list[dict]:
        main([command, str(tmp_path / source), str(tmp_path / target), *options])
        return pq.read_table(tmp_path / target).to_pylist()

    return run_command


def test_filter_mix_encode_decode_round_trip(run, tmp_path):
    schedules_path = tmp_path / "schedules.jsonl"
    vocabulary_path = tokenizer_file(BYTE_VOCABULARY)
    schedules_path.write_text(
        '{"source": "web", "weights": [1, 0, 0]}\n{"source": "books", "weights": [0, 0, 1]}'
    )
    run("filter", "docs", "good")
    run(
        "mix",
        "good",
        "mixed",
        "--schedules",
        str(schedules_path),
        "--volume",
        "2",
        "--max-epochs",
        "2",
    )
    run("encode", "mixed", "tokens", "--vocabulary", vocabulary_path)
    decoded_rows = sorted(
        run("decode", "tokens", "texts", "--vocabulary", vocabulary_path),
        key=lambda row: row["position"],
    )
    assert [row["decoded_text"] for row in decoded_rows] == [
        TEXTS[1],
        TEXTS[1],
        TEXTS[0],
        TEXTS[0],
    ]


def test_ablation_requires_only_stored_ledger(run):
    assert "text" not in run("ledger", "docs", "ledger")[0]
    regained_by_rule = {
        row["rule"]: row["n_regained"]
        for row in run("ablate", "ledger", "costs")
        if row["n_regained"]
    }
    assert regained_by_rule == {"too_short": 2}


def test_existing_output_is_not_overwritten(run):
    run("sketch", "docs", "taken")
    with pytest.raises(AnalysisException, match="already exists"):
        run("filter", "docs", "taken")


def test_missing_required_option_is_reported(run, capsys):
    with pytest.raises(SystemExit):
        run("encode", "docs", "tokens")
    assert "required: --vocabulary" in capsys.readouterr().err
