"""Read a folder with one CSV file, or one subfolder of same-schema CSV files, per year: `2015.csv`, `2016.csv`, ..."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, posexplode

from ladderlake.functions.numbers import VALUE_TYPES, lossless_type
from ladderlake.functions.text import sanitize_column_name
from ladderlake.runtime import run_in_parallel
from ladderlake.schema import SOURCE_COLUMNS, YEARS, get_file_name
from ladderlake.sources.filesystem import SharedPath

_COUNTRY_COLUMNS = {dialect["country"] for dialect in SOURCE_COLUMNS.values()}
# Small enough for one short task. The sample size does not affect the inferred types.
_INFERENCE_SAMPLE_ROWS = 10_000


def with_safe_names(df: DataFrame) -> DataFrame:
    """Sanitize all column names. Raise `ValueError` if the resulting names collide, ignoring case."""
    names = [sanitize_column_name(name) for name in df.columns]
    duplicates = sorted(
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    )
    if duplicates:
        raise ValueError(
            f"Several columns of {df.columns} share the safe name {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def _infer_column_types(
    df: DataFrame, columns: Sequence[str]
) -> tuple[dict[str, str], int]:
    """Return the narrowest type for each non-empty column in `columns`, and the number of rows scanned."""
    if not columns:
        return {}, 0
    cells = df.select(posexplode(array(*columns)).alias("place", "value"))
    stats = (
        cells.groupBy("place")
        .agg(F.max(lossless_type("value")), F.count("*").alias("n_rows"))
        .collect()
    )
    types = {
        columns[position]: VALUE_TYPES[type_index]
        for position, type_index, _ in stats
        if type_index is not None
    }
    return types, stats[0].n_rows if stats else 0


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to its narrowest lossless type. Country names remain strings, even if numeric.

    Spark's built-in inference would parse `1.5d` as a number and drop digits that affect rounding.

    A single non-numeric value makes a column a string, so columns with one in the sample need no further checks.
    The remaining columns are inferred with a full scan, which is skipped if there are none.
    """
    indexed_df = df.toDF(*(f"column_{position}" for position in range(len(df.columns))))
    candidates = [
        column
        for column, name in zip(indexed_df.columns, df.columns)
        if name.lower() not in _COUNTRY_COLUMNS
    ]
    types, n_rows = _infer_column_types(
        indexed_df.coalesce(1).limit(_INFERENCE_SAMPLE_ROWS), candidates
    )
    if n_rows == _INFERENCE_SAMPLE_ROWS:
        types, _ = _infer_column_types(
            indexed_df,
            [column for column in candidates if types.get(column) != "string"],
        )
    typed_df = indexed_df.selectExpr(
        *(
            f"CAST({column} AS {types.get(column, 'string')})"
            for column in indexed_df.columns
        )
    )
    return typed_df.toDF(*df.columns)


def read_csv(
    spark: SparkSession, path: str, infer_types: bool = False, multi_line: bool = False
) -> DataFrame:
    """Read CSV files with a common header and sanitize the column names. A header mismatch fails the read.

    Values remain strings unless `infer_types` is set, which may require an extra scan. Files of any size can be split
    across tasks, unless `multi_line` is set to allow line breaks within quoted fields.
    """
    df = with_safe_names(
        spark.read.csv(
            path, header=True, escape='"', enforceSchema=False, multiLine=multi_line
        )
    )
    return with_inferred_types(df) if infer_types else df


def read_yearly_csv(
    spark: SparkSession,
    folder: str,
    years: Sequence[int] = YEARS,
    infer_types: bool = False,
    multi_line: bool = False,
) -> dict[int, DataFrame]:
    """Read each year's CSV file from `folder` and return the raw tables keyed by year."""
    paths = [SharedPath.of(spark, folder) / get_file_name(year) for year in years]
    if missing := [path.name for path in paths if not path.exists()]:
        raise FileNotFoundError(f"The folder {folder} lacks {', '.join(missing)}")
    return dict(
        zip(
            years,
            run_in_parallel(
                spark,
                lambda path: read_csv(spark, path.uri, infer_types, multi_line),
                paths,
            ),
        )
    )
