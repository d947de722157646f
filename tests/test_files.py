"""Tests for landing delivered files and parsing CSV."""

import csv
import io
import random
from pathlib import Path

import pytest

from ladderlake.functions.csv import csv_fields, csv_lines
from ladderlake.operators.deliveries import delivered_reports, inspect_files
from ladderlake.plans.medallion.jobs import load_bronze
from ladderlake.plans.tables import RAW
from ladderlake.runtime import create_small_df
from ladderlake.sources.csv_folder import read_csv, with_inferred_types, with_safe_names
from ladderlake.sources.filesystem import SharedPath
from ladderlake.sources.landing import LandingFolder
from tests.support import day, make_deliveries_df, make_delivery, collect_sorted

FILES = [
    (-1, "2015.csv", day(0), "﻿a,b\r\nЖ,\U0001d538"),
    (2, "2015.csv", day(1), "﻿a,b\r\nЖ,\U0001d538"),
    (3, "../../escape.csv.gz", day(2), ""),
    (2**40, "", day(3), "\x00\n"),
]


@pytest.fixture
def folder(tmp_path) -> Path:
    return tmp_path / "landing 100%"


@pytest.fixture
def landing(spark, folder) -> LandingFolder:
    return LandingFolder(SharedPath.of(spark, str(folder)))


def snapshot_landed_files(folder: Path) -> dict[Path, tuple]:
    return {
        path: (path.read_bytes(), path.stat().st_mtime_ns)
        for path in folder.glob("[0-9]*/*/*")
    }


def test_landed_files_round_trip_byte_for_byte(spark, landing, folder):
    assert landing.land_once(make_deliveries_df(spark, *FILES))
    assert sorted(
        content for content, _ in snapshot_landed_files(folder).values()
    ) == sorted(f[3].encode() for f in FILES)
    assert collect_sorted(landing.read()) == FILES
    assert collect_sorted(landing.listing()) == [
        (file_id, name, len(text.encode())) for file_id, name, _, text in FILES
    ]


def test_initial_load_is_skipped_when_files_exist(spark, landing, folder):
    landing.land_once(make_deliveries_df(spark, FILES[0]))
    files_before = snapshot_landed_files(folder)
    assert not landing.land_once(make_deliveries_df(spark, *FILES))
    assert snapshot_landed_files(folder) == files_before


def test_external_file_prevents_initial_load_and_is_listed(spark, landing, folder):
    folder.mkdir()
    (folder / "2015.csv").write_text("a,b")
    assert not landing.land_once(make_deliveries_df(spark, *FILES))
    assert collect_sorted(landing.listing()) == [(None, "2015.csv", 3)]


def test_interrupted_load_resumes_without_rewriting_files(spark, landing, folder):
    valid_df = make_deliveries_df(spark, *FILES[:2]).repartition(1)
    failing_df = (
        make_deliveries_df(spark, FILES[2])
        .repartition(1)
        .filter("assert_true(file_id != 3, 'lost') IS NULL")
    )
    with pytest.raises(Exception, match="lost"):
        landing.land_new(valid_df.unionByName(failing_df))
    files_before = snapshot_landed_files(folder)
    assert landing.land_once(make_deliveries_df(spark, *FILES))
    landing.land_new(make_deliveries_df(spark, *FILES))
    assert files_before.items() <= snapshot_landed_files(folder).items()
    assert collect_sorted(landing.read()) == FILES


def test_write_failure_raises_with_file_name(spark, landing, folder):
    folder.mkdir()
    for bucket in range(1024):
        (folder / str(bucket)).touch()
    with pytest.raises(
        Exception, match=r"Cannot store the delivered file \d+/\d+/2_2015.csv"
    ):
        landing.land_new(make_deliveries_df(spark, FILES[1]))


def test_csv_fields_round_trip(spark):
    rng = random.Random(4)
    records = [
        ["".join(rng.choices('a", \té', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(400)
    ]
    records.append(['"' * 30_000, "," * 30_000, ""])
    buffer = io.StringIO()
    for record in records:
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer,
            quoting=quoting,
            lineterminator=rng.choice(["\n", "\r\n", "\n \t\r\n\n"]),
        ).writerow(record)
    content_df = create_small_df(spark, [("﻿" + buffer.getvalue(),)], "content string")
    lines_df = content_df.withColumn("lines", csv_lines("content")).selectExpr(
        "explode(lines) AS line"
    )
    assert [
        fields for (fields,) in lines_df.select(csv_fields("line")).collect()
    ] == records


def test_each_file_is_parsed_with_its_own_header(spark):
    standard_file = make_delivery(1, 2019, 0, "A,1,7.5", ",2,6,,,,,,,surplus")
    header = standard_file[3].partition("\n")[0].split(",")
    reversed_header = ",".join(
        name.upper().replace("_", " ") for name in reversed(header)
    )
    reversed_file = (
        2,
        "2019.csv",
        day(0),
        f'{reversed_header}\n,,,,,,5.5,3," B, Isle"',
    )
    reports = delivered_reports(
        inspect_files(make_deliveries_df(spark, standard_file, reversed_file))
    )
    assert collect_sorted(reports, "country", "happiness_rank", "happiness_score") == [
        (" B, Isle", "3", "5.5"),
        ("A", "1", "7.5"),
        (None, "2", "6"),
    ]


def test_bronze_preserves_all_columns_of_wide_files(spark, lake):
    extra_columns = {
        year: [f"extra_{year}_{index}" for index in range(2001)] for year in RAW
    }
    files = [
        (
            *make_delivery(year, year, 0)[:3],
            ",".join([make_delivery(0, year, 0)[3], *extra_columns[year]]),
        )
        for year in RAW
    ]
    lake.landing.land_new(
        make_deliveries_df(
            spark, *files[1:], (*files[0][:3], files[0][3] + "\n" + "," * 2009 + "last")
        )
    )
    load_bronze(lake)
    assert {
        year: lake.read(table).columns[9:] for year, table in RAW.items()
    } == extra_columns
    assert collect_sorted(lake.read(RAW[2015]), extra_columns[2015][-1]) == [("last",)]


def test_rejected_file_reports_first_failed_check(spark):
    header = make_delivery(0, 2015, 0)[3]
    contents = [" \n", "B.c,b C,A,a", header.replace("family", "kin"), header]
    files = [(index, "2015.csv", day(0), text) for index, text in enumerate(contents)]
    inspected_df = inspect_files(
        make_deliveries_df(spark, *files, (4, "2015.CSV", day(0), header))
    )
    assert collect_sorted(inspected_df, "file_id", "status", "problem_columns") == [
        (0, "empty", None),
        (1, "collision", "a,b_c"),
        (2, "missing", "family"),
        (3, "accepted", None),
        (4, "ignored", None),
    ]


def test_read_csv_sanitizes_column_names_and_optionally_infers_types(spark, tmp_path):
    path = tmp_path / "2015.csv"
    path.write_text('Country,"Economy (GDP, per.Capita)"\n"The ""Old"" Isle",1.5\n')
    assert read_csv(spark, str(path)).dtypes == [
        ("Country", "string"),
        ("Economy_GDP_per_Capita", "string"),
    ]
    assert collect_sorted(read_csv(spark, str(path), infer_types=True)) == [
        ('The "Old" Isle', 1.5)
    ]


def test_type_inference_preserves_values(spark, tmp_path):
    path = tmp_path / "2015.csv"
    path.write_text(
        "Country,a,b,c,d,e\n01,1.5d,0.50049999999999999999,7.537000179290771, 2,\n"
    )
    assert collect_sorted(read_csv(spark, str(path), infer_types=True)) == [
        ("01", "1.5d", "0.50049999999999999999", 7.537000179290771, 2.0, None)
    ]


def test_type_inference_stops_scanning_known_string_columns(spark):
    df = spark.range(50_000).selectExpr(
        "STRING(raise_error('a name was read')) AS country",
        "CASE WHEN id = 3 THEN 'N/A' WHEN id < 40000 THEN '1' ELSE raise_error('read on') END AS score",
        "STRING(id) AS rank",
    )
    assert with_inferred_types(df).dtypes == [
        ("country", "string"),
        ("score", "string"),
        ("rank", "int"),
    ]


def test_type_inference_skips_full_scan_when_all_columns_are_non_numeric(spark):
    df = (
        spark.range(50_000)
        .filter("assert_true(id < 40000, 'read on') IS NULL")
        .selectExpr("'N/A' AS score")
    )
    assert with_inferred_types(df).dtypes == [("score", "string")]


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize("n_repeats", [2, 9_999, 10_000])
def test_type_inference_includes_last_row(spark, tmp_path, n_repeats, multi_line):
    # The edge-case values are synthetic.
    lines = [
        "Country,a,b,c,d,e,f,g",
        *[",1,1,1,1,,,x"] * n_repeats,
        "7,,3000000000,1.5,N/A,4,,5",
    ]
    (tmp_path / "2015.csv").write_text("\n".join(lines))
    df = read_csv(spark, str(tmp_path), infer_types=True, multi_line=multi_line)
    assert [
        dtype for _, dtype in df.dtypes
    ] == "string int bigint double string int string string".split()
    repeated_rows = [(None, 1, 1, 1.0, "1", None, None, "x")] * n_repeats
    assert collect_sorted(df) == [
        ("7", None, 3000000000, 1.5, "N/A", 4, None, "5"),
        *repeated_rows,
    ]


def test_header_only_file_keeps_string_columns(spark, tmp_path):
    (tmp_path / "2015.csv").write_text("Country,Score\n")
    assert read_csv(spark, str(tmp_path), infer_types=True).dtypes == [
        ("Country", "string"),
        ("Score", "string"),
    ]


def test_multi_line_option_parses_embedded_newlines(spark, tmp_path):
    (tmp_path / "2015.csv").write_text('Country,Rank\n"North\nLand",1\n')
    assert collect_sorted(read_csv(spark, str(tmp_path), multi_line=True)) == [
        ("North\nLand", "1")
    ]


def test_read_csv_raises_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_sanitized_column_name_collision_raises(spark):
    with pytest.raises(ValueError, match="a_b"):
        with_safe_names(create_small_df(spark, [], "`A B` string, `a.b` string"))
