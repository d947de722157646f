"""Scaled MinHash sketches (Broder, 1997; Irber et al., 2022): all shingle hashes below a fixed threshold.

Every text is sampled at the same rate with the same predicate, so sketch size grows with text length. The sketch of a
union is the union of the sketches. Unlike fixed-size sketches, these can detect a short text inside a much longer one.
Sketches are sorted arrays of longs and are only comparable if built with the same `Sketcher`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ladderlake.llm.corpus import let, text_or_empty, with_struct_fields, words
from ladderlake.operators.joins import lookup_join
from ladderlake.runtime import materialize

_HASH_RANGE = 2**63


@dataclass(frozen=True)
class Sketcher:
    """Samples `fraction` of the hashes of all `shingle_words`-word shingles. A shorter text is a single shingle."""

    shingle_words: int = 5
    fraction: float = 1 / 8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.fraction <= 1:
            raise ValueError(
                "shingle_words must be positive, and fraction above 0 and at most 1"
            )

    def retains(self, shingle_hash: Column) -> Column:
        return shingle_hash <= int(self.fraction * _HASH_RANGE) - 1

    def _sample(self, hashes: Column) -> Column:
        """Return the retained hashes, or the minimum hash if there are none, so short texts stay distinguishable."""

        def fall_back_to_min(retained: Column) -> Column:
            return when(size(retained) > 0, retained).otherwise(
                F.slice(sort_array(hashes), 1, 1)
            )

        return let(
            sort_array(array_distinct(F.filter(hashes, self.retains))), fall_back_to_min
        )

    def _shingle_hashes(self, tokens: Column) -> Column:
        def hash_at(start: Column) -> Column:
            return shiftrightunsigned(
                xxhash64(F.slice(tokens, start, self.shingle_words)), 1
            )

        starts = sequence(
            lit(1), greatest(size(tokens) - self.shingle_words + 1, lit(1))
        )
        return when(size(tokens) > 0, transform(starts, hash_at)).otherwise(array())

    def sketch(self, text: Column) -> Column:
        """Return the sketch of a text. It is empty only if the text is null or has no words."""
        tokens = transform(words(coalesce(text, lit(""))), lambda word: xxhash64(word))
        return let(let(tokens, self._shingle_hashes), self._sample)

    def merge(self, *sketches: Column) -> Column:
        """Merge sketches into the sketch of the union of their texts' shingles."""
        return let(concat(*sketches), self._sample)


def _intersection_size(first: Column, second: Column) -> Column:
    return size(array_intersect(first, second))


def resemblance(first: Column, second: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets. Returns 1 if both are empty."""
    return coalesce(
        try_divide(_intersection_size(first, second), size(array_union(first, second))),
        lit(1.0),
    )


def containment(part: Column, whole: Column) -> Column:
    """Estimate the fraction of shingles in `part` that also occur in `whole`. Returns 1 if `part` is empty."""
    return coalesce(try_divide(_intersection_size(part, whole), size(part)), lit(1.0))


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def with_sketches(
    docs: DataFrame,
    sketcher: Sketcher = Sketcher(),
    text_col: str = "text",
    to: str = "sketch",
) -> DataFrame:
    """Add a column named `to` containing the sketch of `text_col`.

    Rows are sketched independently, so ids may be null or duplicated, and identical texts get identical sketches.
    A text that is null or has no words gets an empty sketch.
    """
    return with_struct_fields(docs, struct(sketcher.sketch(col(text_col)).alias(to)))


def compare_texts(
    docs: DataFrame, other_cols: Sequence[str], sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Compare each row's `text` with the texts in `other_cols`, such as other versions of the same document.

    Adds the `fingerprint` of the text and, for each other column, `<name>_fingerprint`, the resemblance `near_<name>`
    and the containment `contained_in_<name>`. Rows and nulls are handled as in `with_sketches`.
    """

    def compare_sketches(sketches: Column) -> Column:
        text_sketch = sketches[0]
        fields = {"fingerprint": sketch_to_hex(sketches[0])}
        for index, name in enumerate(other_cols, 1):
            fields[f"{name}_fingerprint"] = sketch_to_hex(sketches[index])
            fields[f"near_{name}"] = resemblance(text_sketch, sketches[index])
            fields[f"contained_in_{name}"] = containment(text_sketch, sketches[index])
        return struct(*(value.alias(name) for name, value in fields.items()))

    return with_struct_fields(
        docs,
        let(transform(array("text", *other_cols), sketcher.sketch), compare_sketches),
    )


def corpus_sketch(docs: DataFrame, sketcher: Sketcher = Sketcher()) -> DataFrame:
    """Return the merged sketch of all documents. It grows with the corpus, so it is stored as one row per `hash`."""
    hashes = docs.select(explode(sketcher.sketch(text_or_empty())).alias("hash"))
    return hashes.filter(sketcher.retains(col("hash"))).distinct()


def containment_in_corpus(
    docs: DataFrame, corpus: DataFrame, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Estimate, for each `doc_id`, the fraction of its shingles that occur in a `corpus_sketch`.

    `containment` is based on `n_hashes` samples and is null if there are none. Rows sharing an id, including a null
    id, are merged.
    """
    retained = F.filter(sketcher.sketch(text_or_empty()), sketcher.retains)
    doc_hashes = materialize(
        docs.select("doc_id", explode_outer(retained).alias("hash")).distinct()
    )
    corpus_hashes = materialize(corpus.select("hash", lit(True).alias("is_known")))
    return (
        lookup_join(doc_hashes, corpus_hashes, ["hash"], ["doc_id"], "left")
        .groupBy("doc_id")
        .agg(
            expr("count(hash) AS n_hashes"),
            expr("try_divide(count(is_known), count(hash)) AS containment"),
        )
    )
