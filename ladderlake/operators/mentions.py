"""Find known names in free text by joining on token n-grams. Supports any number of names, of any length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, posexplode

from ladderlake.operators.joins import find_hot_keys, skew_join
from ladderlake.runtime import run_in_parallel, materialize

MASK = "@"
# A token is a word or any other single character, so concatenating the tokens reproduces the text.
_TOKEN = r"(?s)[\p{L}\p{M}\p{N}]+|."


def _tokens(text_col: str) -> str:
    return f"regexp_extract_all({text_col}, r'{_TOKEN}', 0)"


def with_mentions(
    texts: DataFrame, keys: Sequence[str], text_col: str, countries: DataFrame
) -> DataFrame:
    """Add `names`, the `countries` mentioned in each text in order, and `masked`, the text with those mentions masked.

    Matching is exact and on whole words. Overlaps resolve to the leftmost, then longest match. `keys` must uniquely
    identify a row. An n-gram is a candidate only if some name has the same first token and token count.
    """
    distinct_names = (
        countries.filter(r"country RLIKE r'\p{L}'").select("country").distinct()
    )
    names, texts = run_in_parallel(
        texts.sparkSession, materialize, [distinct_names, texts]
    )
    # Token arrays are several times larger than their text, so tokenize again after each shuffle.
    tokens = expr(_tokens(text_col))
    prefixes = names.selectExpr(f"{_tokens('country')} AS tokens").selectExpr(
        "tokens[0] AS token", "size(tokens) AS n"
    )
    name_lengths = prefixes.groupBy("token").agg(collect_set("n").alias("lengths"))

    text_tokens = texts.select(
        *keys, posexplode(tokens).alias("start", "token")
    ).filter("token != ' '")
    candidate_spans = skew_join(
        text_tokens, name_lengths, "token", find_hot_keys(text_tokens, "token")
    )
    candidate_spans = candidate_spans.selectExpr(
        *keys, "start", "explode(lengths) AS n"
    )
    ngram_sql = "array_join(slice(tokens, run.start + 1, run.n), '') AS country"
    spans_by_text = candidate_spans.groupBy(*keys).agg(
        expr("collect_list(struct(start, n)) AS runs")
    )
    ngrams = materialize(
        texts.join(spans_by_text, list(keys))
        .withColumn("tokens", tokens)
        .selectExpr(
            *keys,
            f"inline(transform(runs, run -> struct(run.start, run.start + run.n AS stop, {ngram_sql})))",
        )
    )
    matches = skew_join(
        ngrams, names, "country", find_hot_keys(ngrams, "country")
    ).groupBy(*keys)
    matches = matches.agg(
        expr(
            "sort_array(collect_list(struct(start, -stop AS rank, stop, country))) AS found"
        )
    )

    non_overlapping = """aggregate(found, slice(found, 1, 0), (taken, next) ->
        IF(next.start < try_element_at(taken, -1).stop, taken, array_append(taken, next)))"""
    masked = f"""transform(tokens, (token, at) -> CASE
        WHEN array_contains(found.start, at) THEN '{MASK}'
        WHEN token = '{MASK}' OR exists(found, name -> at > name.start AND at < name.stop) THEN ''
        ELSE token END)"""
    return (
        texts.join(
            matches.withColumn("found", expr(non_overlapping)), list(keys), "left"
        )
        .withColumn("tokens", tokens)
        .selectExpr(
            *texts.columns,
            "coalesce(found.country, array()) AS names",
            f"array_join({masked}, '') AS masked",
        )
    )
