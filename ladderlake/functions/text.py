"""Sanitize column names, and normalize names and sentences for comparison."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    pandas_udf,
    regexp_replace,
    replace,
    translate,
    trim,
    when,
)

# Characters to replace with underscores, and characters to remove, when sanitizing a column name.
_TO_UNDERSCORE = " ."
_CHARS_TO_REMOVE = "(),"


def sanitize_header(header: Column) -> Column:
    """Convert a header field to a valid table column name, preserving case."""
    return translate(
        header, _TO_UNDERSCORE + _CHARS_TO_REMOVE, "_" * len(_TO_UNDERSCORE)
    )


def sanitize_column_name(header: str) -> str:
    """Apply the `sanitize_header` rules to a DataFrame column name."""
    return header.translate(
        str.maketrans(_TO_UNDERSCORE, "_" * len(_TO_UNDERSCORE), _CHARS_TO_REMOVE)
    )


def normalize_nfc(text: Column) -> Column:
    """Normalize `text` to Unicode NFC. Spark has no built-in for this, so a UDF handles just the non-ASCII values."""

    @pandas_udf("string")
    def normalize(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    non_ascii_text = when(octet_length(text) > length(text), text)
    return coalesce(normalize(non_ascii_text), text)


def normalize_name(name: Column) -> Column:
    """Normalize a name's Unicode form, case, ampersands and whitespace. Accents are preserved."""
    normalized = replace(lower(normalize_nfc(name)), lit("&"), lit("and"))
    return trim(regexp_replace(normalized, r"[ \t\r\n\u00A0]+", " "))


def collapse_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, r"\s+", " "))


def fold_sentence(sentence: Column) -> Column:
    """Lowercase a sentence and normalize its ASCII whitespace."""
    return collapse_whitespace(lower(sentence))
