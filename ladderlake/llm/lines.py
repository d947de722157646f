"""Line deduplication within edit distance 1, using a join on deletion neighbourhoods (Bocek et al., 2007).

Two lines are one edit apart if deleting a character from the longer one gives the shorter one, or if deleting the same
position from both makes them equal. Each line is therefore used twice: with its own length as `width`, and as the
`short` side of a match with lines one character longer. A variant's key hashes the remaining text and the deletion
position, so all lines sharing a key are within the threshold and each only needs to be compared with the earliest.

Lines that match after deleting one character also match after deleting any block that contains it. Deletions are thus
refined in three stages (half the line, the square root of that, one character), and only blocks whose variant is
shared with another line are refined. This finds every matching variant without hashing a long line once per character.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    left,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from ladderlake.functions.columns import evaluate_once
from ladderlake.llm.corpus import (
    KEY,
    WORD,
    hint_shuffle_join,
    select_keyed_text,
    let,
    unused_column_name,
    text_or_empty,
    join_document_results,
)
from ladderlake.llm.steps import Store, with_group_summary, workspace
from ladderlake.runtime import materialize

_LINE_KEY = (*KEY, "line_no")
# Half-line deletions by name: (whether the line is the short side, which half is deleted).
_HALVES = {"tail": (0, 0), "head": (0, 1), "short_tail": (1, 0), "short_head": (1, 1)}


def _deletion_variant(
    parent_key: Column, piece: Column, short: Column, start: Column, width: Column
) -> Column:
    """Delete `width` characters (one fewer on the short side) from `piece` at zero-based offset `start`.

    Returns a struct of the variant's `key`, the deleted `piece` to refine further, and its `width`.
    """
    prefix = left(piece, start)
    suffix = substr(piece, start + width - short + 1)
    return struct(
        xxhash64(parent_key, start, prefix, suffix).alias("key"),
        substr(piece, start + 1, width - short).alias("piece"),
        width.alias("width"),
    )


def _half_deletion_variant(
    line: Column, length: Column, short: Column, side: Column
) -> Column:
    width = length + short
    middle = shiftright(width + 1, 1)
    return _deletion_variant(
        width,
        line,
        short,
        side * middle,
        when(side == 0, middle).otherwise(width - middle),
    )


def _refine_variants(variants: DataFrame, block_size: Column) -> DataFrame:
    """Explode each variant into deletions of `block_size` characters of its piece, keeping the parent in `wider`."""
    blocks = variants.filter("width > 0").withColumn("step", block_size)
    blocks = blocks.withColumn("start", explode(expr("sequence(0, width - 1, step)")))
    variant = _deletion_variant(
        *map(col, ("key", "piece", "short", "start")),
        expr("least(step, width - start)"),
    )
    refined = blocks.select(
        *_LINE_KEY,
        "short",
        struct("key", "piece").alias("wider"),
        variant.alias("variant"),
    )
    return refined.select(*_LINE_KEY, "short", "wider", "variant.*")


def _filter_shared_variants(variants: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Keep variants shared by multiple lines. All-`short` groups are dropped, as they match at their own length."""
    filter_aggs = {"n_lines": count("*"), "all_short": F.min("short")}
    shared = with_group_summary(
        variants,
        "key",
        _LINE_KEY,
        "n_lines > 1 AND all_short = 0",
        **filter_aggs,
        **extra_aggs,
    )
    return shared.drop(*filter_aggs)


def _first_occurrences(texts: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct line, identified by the combination of its `_HALVES` keys."""
    lines = texts.select(*KEY, posexplode(split("text", "\n")).alias("line_no", "line"))
    lines = lines.filter(col("line").rlike(WORD)).withColumn("length", F.length("line"))
    half_keys = [
        _half_deletion_variant(col("line"), col("length"), lit(short), lit(side))[
            "key"
        ].alias(name)
        for name, (short, side) in _HALVES.items()
    ]
    earliest = (
        lines.select(*_LINE_KEY, *half_keys)
        .groupBy(*_HALVES)
        .agg(F.min(struct(*_LINE_KEY)).alias("place"))
    )
    return earliest.select("place.*", *_HALVES)


def _find_near_duplicate_lines(
    store: Store, texts: DataFrame, distinct_lines: DataFrame
) -> DataFrame:
    """Return the line keys of first occurrences that are one edit from an earlier line. Keys may be duplicated."""
    stack_args = ", ".join(
        f"{name}, {short}, {side}" for name, (short, side) in _HALVES.items()
    )
    halves = _filter_shared_variants(
        distinct_lines.selectExpr(
            *_LINE_KEY, f"stack({len(_HALVES)}, {stack_args}) AS (key, short, side)"
        )
    )
    halves_by_doc = store(
        halves.groupBy(*KEY).agg(
            collect_list(struct("line_no", "short", "side")).alias("wanted")
        )
    )
    candidates = (
        texts.join(hint_shuffle_join(halves_by_doc), list(KEY))
        .select(*KEY, "wanted", evaluate_once(split("text", "\n")).alias("lines"))
        .selectExpr(
            *KEY,
            "inline(transform(wanted, w -> struct(w AS half, lines[w.line_no] AS line)))",
        )
        .select(*KEY, "half.*", "line")
    )
    half = _half_deletion_variant(
        col("line"), F.length("line"), col("short"), col("side")
    )
    halves = store(
        candidates.select(*_LINE_KEY, "short", half.alias("half")).select(
            *_LINE_KEY, "short", "half.*"
        )
    )
    blocks = store(
        _filter_shared_variants(
            _refine_variants(halves, ceil(sqrt("width")).cast("int")).drop("wider")
        )
    )
    pairs = _filter_shared_variants(
        _refine_variants(blocks, lit(1)),
        earliest=F.min(struct(struct(*_LINE_KEY).alias("place"), "wider")),
    )
    # The parent key hashes everything outside the parent piece, so the lines' edit distance equals that of the pieces.
    is_match = "wider.key = earliest.wider.key AND levenshtein(wider.piece, earliest.wider.piece, 1) >= 0"
    return (
        pairs.filter(struct(*_LINE_KEY) > col("earliest.place"))
        .filter(is_match)
        .select(*_LINE_KEY)
    )


def _lines_to_keep(docs: DataFrame, max_edits: int) -> DataFrame:
    if max_edits not in (0, 1):
        raise ValueError("max_edits must be 0 or 1")
    texts = select_keyed_text(docs)
    with workspace(docs.sparkSession) as store:
        distinct_lines = store(_first_occurrences(texts))
        flags = distinct_lines.select(*_LINE_KEY, lit(False).alias("is_near"))
        if max_edits:
            flags = flags.unionByName(
                _find_near_duplicate_lines(store, texts, distinct_lines).withColumn(
                    "is_near", lit(True)
                )
            )
        lines_by_doc = (
            flags.repartition(*KEY)
            .groupBy(*KEY)
            .agg(
                expr("collect_list(line_no) AS firsts"),
                expr("collect_set(IF(is_near, line_no, NULL)) AS near"),
            )
        )
        return materialize(
            lines_by_doc.selectExpr(
                *KEY, "array_except(firsts, near) AS kept", "size(near) AS n_near"
            )
        )


def _rebuild_text(found: Column) -> Column:
    def build_result(lines: Column) -> Column:
        kept_idx = coalesce(found["kept"], array().cast("array<int>"))
        blank_idx = F.filter(
            sequence(lit(0), size(lines) - 1), lambda i: ~lines[i].rlike(WORD)
        )
        return let(
            sort_array(concat(kept_idx, blank_idx)),
            lambda output_idx: struct(
                array_join(transform(output_idx, lambda i: lines[i]), "\n").alias(
                    "kept_text"
                ),
                (size(lines) - size(output_idx) + size(kept_idx))
                .cast("long")
                .alias("n_lines"),
                (size(lines) - size(output_idx)).cast("long").alias("n_removed"),
                coalesce(found["n_near"], lit(0)).cast("long").alias("n_near"),
            ),
        )

    return let(split(text_or_empty(), "\n"), build_result)


def remove_repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove every line within `max_edits` (0 or 1) character edits of an earlier line in the input.

    Lines are split on line feeds and ordered by `doc_id`, then by line number. Lines with no words are neither counted
    nor removed; all others are compared, regardless of length. Adds `kept_text`, `n_lines`, `n_removed` and `n_near`,
    the number of removed lines that are near duplicates rather than exact ones. Lines are identified by their hashes.

    Duplicate rows count as one document and get the same result. Null ids sort last, and different texts with the
    same id are ordered by hash. Null text is treated as empty.
    """
    return join_document_results(docs, _lines_to_keep(docs, max_edits), _rebuild_text)


def drop_repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Replace `text` with the deduplicated text from `remove_repeated_lines`, keeping the input columns.

    Documents whose lines are all removed are dropped. Documents that had no lines are kept, with null text replaced
    by an empty string.
    """
    temp_col = unused_column_name(docs) + "_lines"
    rebuilt = join_document_results(
        docs,
        _lines_to_keep(docs, max_edits),
        lambda found: struct(_rebuild_text(found).alias(temp_col)),
    )
    result = col(temp_col)
    should_keep = (result["n_removed"] == 0) | (result["n_removed"] < result["n_lines"])
    return (
        rebuilt.filter(should_keep)
        .withColumn("text", result["kept_text"])
        .drop(temp_col)
    )
