from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError

from tallyloft.errors import LoadError, MissingTableError
from tallyloft.sources.csv_bodies import csv_body_source
from tallyloft.sources.csv_files import CsvFormat, csv_folder_source
from tallyloft.warehouse.access import analyst_view
from tallyloft.warehouse.loader import LoadReport, bulk_load, get_rejected_inputs
from tests.support import ANSWER_SCHEMA, assert_rows

EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 1, 2)
EXISTING_ROWS = [(1, EARLY, 5), (2, LATE, 5), (2, LATE, 5)]
INCOMING_ROWS = [(1, LATE, 9), (2, EARLY, 9)]
VALID_CSV = "1,2024-01-02 00:00:00,9\n2,2024-01-01 00:00:00,9\n"
# Intentionally malformed: the second line has a non-numeric score.
MALFORMED_CSV = "3,2024-01-02 00:00:00,9\n4,2024-01-02 00:00:00,ten\n"
KEYS = {"primary_key": ["id"], "order_key": ["created_at"]}


@pytest.fixture
def target(schema, frame):
    table = schema.table("answers")
    table.publish(frame(ANSWER_SCHEMA, EXISTING_ROWS))
    return table


@pytest.fixture
def staged(frame):
    return lambda *bodies: csv_body_source(
        frame("file_id BIGINT, body STRING", enumerate(bodies))
    )


@pytest.mark.parametrize(
    ("mode", "once", "twice"),
    [
        (
            "append",
            EXISTING_ROWS + INCOMING_ROWS * 2,
            EXISTING_ROWS + INCOMING_ROWS * 4,
        ),
        ("replace", INCOMING_ROWS * 2, INCOMING_ROWS * 2),
        ("upsert", [(1, LATE, 9), (2, LATE, 5)], [(1, LATE, 9), (2, LATE, 5)]),
    ],
)
def test_load_modes_on_first_run_and_rerun(target, staged, mode, once, twice):
    source = staged(VALID_CSV, MALFORMED_CSV, VALID_CSV, None)
    for expected in (once, twice):
        report = bulk_load(source, target, mode, **KEYS)
        assert report == LoadReport(len(expected), inputs=4, refused_inputs=2)
        assert_rows(analyst_view(target).read(), expected)
        assert_rows(
            get_rejected_inputs(target), [(1, "score_invalid", 2), (3, "no_body", None)]
        )


def test_replace_preserves_existing_rows_when_all_inputs_are_rejected(target, staged):
    with pytest.raises(LoadError, match="none of 2"):
        bulk_load(staged(MALFORMED_CSV, None), target, "replace")
    assert_rows(target.read(), EXISTING_ROWS)


@pytest.mark.parametrize("bodies", [(), ("", MALFORMED_CSV)])
def test_replace_with_empty_batch_truncates_table(target, staged, bodies):
    bulk_load(staged(*bodies), target, "replace")
    assert_rows(target.read(), [])


def test_upsert_with_empty_batch_deduplicates_existing_rows(target, staged):
    bulk_load(staged(), target, "upsert", **KEYS)
    assert_rows(target.read(), set(EXISTING_ROWS))


@pytest.mark.parametrize(
    ("mode", "options", "error"),
    [
        ("upsert", {}, ValueError),
        ("upsert", {"primary_key": ["id"]}, ValueError),
        ("upsert", {**KEYS, "order_key": ["absent"]}, LoadError),
        ("merge", {}, ValueError),
        ("append", {"columns": ["id", "absent"]}, LoadError),
        ("append", {"personal_data": ["absent"]}, LoadError),
    ],
)
def test_invalid_arguments_raise_before_loading(target, staged, mode, options, error):
    with pytest.raises(error):
        bulk_load(staged(VALID_CSV), target, mode, **options)
    assert_rows(target.read(), EXISTING_ROWS)


def test_subsequent_load_does_not_expose_pii_columns(target, staged):
    bulk_load(staged(VALID_CSV), target, "replace", personal_data=["id"])
    bulk_load(staged(VALID_CSV), target, "append")
    assert_rows(analyst_view(target).read(), [row[1:] for row in INCOMING_ROWS * 2])


def test_missing_target_table_raises(schema, staged):
    with pytest.raises(MissingTableError):
        bulk_load(staged(VALID_CSV), schema.table("absent"), "append")


def test_csv_fields_map_to_listed_columns_by_position(spark, schema, tmp_path):
    (tmp_path / "part.txt").write_bytes(b'x|y\r\n7|a\r\n8|""\r\n|\r\n')
    target = schema.table("payments")
    target.create("note STRING, amount INT, refunded BOOLEAN DEFAULT false")
    source = csv_folder_source(
        spark, str(tmp_path), CsvFormat("|", header=True, crlf=True)
    )
    bulk_load(
        source, target, "append", columns=["AMOUNT", "note"], personal_data=["note"]
    )
    assert_rows(target.read(), [("a", 7, False), ("", 8, False), (None, None, False)])
    assert analyst_view(target).read().columns == ["amount", "refunded"]


@pytest.mark.parametrize("bad", [MALFORMED_CSV, "3\n", "3,2024-01-02 00:00:00,9,web\n"])
def test_malformed_record_fails_entire_folder_load(spark, target, tmp_path, bad):
    (tmp_path / "good.csv").write_text(VALID_CSV)
    (tmp_path / "bad.csv").write_text(bad)
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        bulk_load(csv_folder_source(spark, str(tmp_path)), target, "append")
    assert_rows(target.read(), EXISTING_ROWS)
