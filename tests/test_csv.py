"""Tests for reading and writing CSV. The malformed lines are synthetic."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloft import storage
from tallyloft.errors import ExportExistsError
from tallyloft.sources.csv_bodies import (
    Dialect,
    filter_invalid_lines,
    csv_body_source,
    parse_lines,
)
from tallyloft.sources.csv_files import CsvFormat, read_csv
from tallyloft.sources.exports import export_csv, read_export
from tests.awkward import BAD_ANSWER_LINES, TEXTS
from tests.support import ANSWER_SCHEMA, assert_rows, collect_tuples

NAME_SCHEMA = "name VARCHAR(32), gender VARCHAR(8)"
PAIR_SCHEMA = "id INT, word STRING"


@pytest.fixture
def files(frame):
    return lambda *bodies: frame("file_id BIGINT, body STRING", enumerate(bodies))


def parse_rows(files_df, columns, dialect=Dialect()):
    return parse_lines(files_df, StructType.fromDDL(columns), dialect).select(
        "line_no", "row.*"
    )


@pytest.mark.parametrize(
    ("header", "first_line", "kept"),
    [
        ("always", "Ada,F", []),
        ("always", "a banner", []),
        ("detect", "Name,GENDER", []),
        ("detect", "Ada,F", [(1, "Ada", "F")]),
        ("detect", "\ufeffname,gender", [(1, "\ufeffname", "gender")]),
        ("none", "name,gender", [(1, "name", "gender")]),
    ],
)
def test_header_mode_applies_only_to_first_line(files, header, first_line, kept):
    body = f'{first_line}\r\n\nname,gender\n"O\'Neil",\n'
    parsed_df = parse_rows(files(body), NAME_SCHEMA, Dialect(header, quoting=False))
    assert_rows(parsed_df, [*kept, (3, "name", "gender"), (4, '"O\'Neil"', "")])


def test_parses_quoted_fields_containing_commas_and_quotes(files):
    body = '"a, ""b""",2024-01-02,1.5,true\n"",,"",\n,"",,""'
    assert collect_tuples(
        parse_rows(files(body), "word STRING, day DATE, share DOUBLE, flag BOOLEAN")
    ) == [
        (1, 'a, "b"', date(2024, 1, 2), 1.5, True),
        (2, "", None, None, None),
        (3, None, None, None, None),
    ]


def test_invalid_line_rejects_entire_file(files):
    staged_df = files(
        *(f"1,2024-01-15 00:00:00,9\n\n{line}\n" for line in BAD_ANSWER_LINES)
    )
    batch = csv_body_source(staged_df)(StructType.fromDDL(ANSWER_SCHEMA))
    assert_rows(batch.rows, [])
    assert [line_no for _, _, line_no in collect_tuples(batch.intake)] == [3] * len(
        BAD_ANSWER_LINES
    )


def test_reports_first_validation_error_per_line(files):
    lines = ["a,b,c", "n" * 33 + "," + "g" * 9, "Ada," + "g" * 9, "🎁" * 32 + ",F"]
    parsed_df = parse_lines(
        files("\n".join(lines)), StructType.fromDDL(NAME_SCHEMA), Dialect(quoting=False)
    )
    invalid_df = filter_invalid_lines(parsed_df)
    expected_errors = ["field_count", "name_too_long", "gender_too_long"]
    assert_rows(
        invalid_df,
        [(0, n + 1, lines[n], error) for n, error in enumerate(expected_errors)],
    )


def test_detects_invalid_line_at_end_of_large_file(files):
    body = '"1","2024-01-15 00:00:00","9"\n' * 50_000
    batch = csv_body_source(files(body, body + "x"))(StructType.fromDDL(ANSWER_SCHEMA))
    assert batch.rows.count() == 50_000
    assert_rows(batch.intake, [(0, None, None), (1, "field_count", 50_001)])
    assert batch.rows.select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("layout", [CsvFormat(), CsvFormat("|", header=True)])
def test_export_round_trips_edge_case_values(spark, frame, tmp_path, layout):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 120)
    rows = [(1, word, timestamp) for word in [*TEXTS, "\\N", "#", "\0", "a|b", '"']] + [
        (None,) * 3
    ]
    df = frame("id INT, word STRING, at TIMESTAMP_NTZ", rows)
    export_csv(df, str(tmp_path), layout=layout)
    assert_rows(read_export(spark, str(tmp_path), df.schema, layout), rows)


words = st.none() | st.text(st.sampled_from(' \t\r\n,"\\#a\ufeff\x00🎁'), max_size=6)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(st.tuples(words, words), min_size=40, max_size=80))
def test_export_round_trips_arbitrary_text(spark, frame, rows):
    df = frame("one STRING, other STRING", rows)
    csv_format = CsvFormat(header=True)
    destination = storage.work_folder(spark, "export")
    export_csv(df, destination, layout=csv_format)
    assert_rows(read_export(spark, destination, df.schema, csv_format), rows)


def test_export_overwrites_only_when_replace_is_set(spark, frame, tmp_path):
    original_df = frame(PAIR_SCHEMA, [(1, "a")])
    replacement_df = frame(PAIR_SCHEMA, [(2, "b")])
    export_csv(original_df, str(tmp_path))
    original_files = set(tmp_path.rglob("*"))
    with pytest.raises(ExportExistsError):
        export_csv(replacement_df, str(tmp_path))
    assert set(tmp_path.rglob("*")) == original_files

    export_csv(replacement_df, str(tmp_path), replace=True)
    assert {path.name for path in original_files & set(tmp_path.rglob("[!.]*"))} == {
        "_SUCCESS"
    }
    assert_rows(read_export(spark, str(tmp_path), original_df.schema), [(2, "b")])


def test_failed_overwrite_preserves_previous_export(spark, frame, tmp_path):
    df = frame(PAIR_SCHEMA, [(1, "a")])
    export_csv(df, str(tmp_path))
    original_files = set(tmp_path.iterdir())
    with pytest.raises(PySparkException):
        failing_df = df.withColumn("word", F.raise_error("stop").cast("string"))
        export_csv(failing_df, str(tmp_path), replace=True)
    assert set(tmp_path.iterdir()) == original_files
    assert_rows(read_export(spark, str(tmp_path), df.schema), [(1, "a")])


def test_export_from_another_run_is_retained_but_hidden_from_csv_reader(
    spark, frame, tmp_path
):
    (tmp_path / "export-part-00000.csv").write_text("1,a\n")
    (retained_dir,) = export_csv(
        frame(PAIR_SCHEMA, [(2, "b")]), str(tmp_path), replace=True
    )
    for recursive in (False, True):
        assert_rows(
            spark.read.csv(str(tmp_path), PAIR_SCHEMA, recursiveFileLookup=recursive),
            [(2, "b")],
        )
    assert storage.read_lines(spark, f"{retained_dir}/export-part-00000.csv") == ["1,a"]


def test_export_never_overwrites_destination_with_unrelated_files(frame, tmp_path):
    (tmp_path / "notes.txt").write_text("not an export")
    with pytest.raises(ExportExistsError):
        export_csv(frame(PAIR_SCHEMA, []), str(tmp_path), replace=True)
    assert list(tmp_path.iterdir()) == [tmp_path / "notes.txt"]


@pytest.mark.parametrize(
    ("kind", "values"), [("STRING", ["a", "", None]), ("INT", [None, 1])]
)
def test_export_round_trips_single_column(spark, frame, tmp_path, kind, values):
    df = frame(f"value {kind}", zip(values))
    export_csv(df, str(tmp_path))
    assert_rows(read_export(spark, str(tmp_path), df.schema), zip(values))


def test_read_csv_accepts_crlf_and_lf_line_endings(spark, tmp_path):
    (tmp_path / "crlf.csv").write_bytes(b"Ann,F\r\nBo,M\r\n")
    (tmp_path / "lf.csv").write_bytes(b"Cy,F\n")
    df = read_csv(
        spark, str(tmp_path), StructType.fromDDL("name STRING, gender STRING")
    )
    assert_rows(df, [("Ann", "F"), ("Bo", "M"), ("Cy", "F")])
