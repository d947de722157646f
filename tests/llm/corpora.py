"""Small synthetic corpora and helpers for the tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ladderlake.runtime import create_small_df

Rows = Sequence[tuple[int | None, str | None]]

# Names that collide with the operators' output or temporary columns, and names that require quoting.
CONFLICTING_COLUMNS = (
    "id",
    "digest",
    "node",
    "key",
    "seed",
    "size",
    "row",
    "position",
    "kept",
    "_work0",
    "_salt",
    "a.b",
    "c `d`",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of random alphabetic words. Texts with different seeds share no passages."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioulmnst")
    return " ".join(
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def make_overlapping_documents(
    seed: int, n_documents: int, alphabet: Sequence[str], separator: str
) -> list[tuple[int, str]]:
    """Generate documents that mix shared spans with random tokens, so matches overlap and end at varied offsets."""
    rng, texts = random.Random(seed), []
    for _ in range(n_documents):
        tokens = []
        for _ in range(rng.randrange(1, 5)):
            source_tokens = (
                rng.choice(texts)
                if texts and rng.random() < 0.6
                else rng.choices(alphabet, k=30)
            )
            start = rng.randrange(len(source_tokens))
            tokens += source_tokens[start : start + rng.randrange(4, 40)] + rng.choices(
                alphabet, k=rng.randrange(3)
            )
        texts.append(tokens)
    return list(
        zip(rng.sample(range(-50, 5000), n_documents), map(separator.join, texts))
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and very long texts, duplicate rows and ids, and unusual whitespace and Unicode."""
    passage = random_text(901, 70)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, passage),
        (9004, passage),
        (9005, random_text(902, 60)),
        (9005, random_text(903, 60) + "\n" + passage),
        (None, passage.replace(" ", " \t", 9) + "\r\n" + random_text(904, 55)),
        (None, None),
        (9006, random_text(905, 60_000)),
        (9007, "echo " * 3000),
        (9008, "naïve café 😀 日本語 ΟΔΟΣ é \x00 \x1c x\u0085y"),
        (9009, "z" * 20_000),
    ]


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    return create_small_df(spark, rows, schema)


def with_conflicting_columns(docs_df: DataFrame, *extra_columns: str) -> DataFrame:
    return docs_df.withColumns(
        dict.fromkeys((*CONFLICTING_COLUMNS, *extra_columns), lit("mine"))
        | {"lang": lit(None).cast("string")}
    )


def preserves_conflicting_columns(rows: Sequence) -> bool:
    """Check that the columns added by `with_conflicting_columns` are unchanged in the collected rows."""
    return all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    ) and all(row.lang is None for row in rows)


def to_multiset(rows: Iterable, *columns: str) -> Counter:
    """Return the given columns of collected rows as a multiset, for order-independent comparison."""
    return Counter(tuple(row[name] for name in columns) for row in rows)


def nulls_last_key(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
