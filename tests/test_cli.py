import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyloft.cli import main
from tallyloft.plans import expected
from tallyloft.sources.datasets import read_table
from tests.support import assert_matches_sql, assert_rows

RUN_DATE_ARGS = ("--run-date", "2024-01-15")
HALF_YEAR_ARGS = ("--run-date", "2024-01-01", "--last-date", "2024-06-30")


@pytest.fixture
def run(spark, schema):
    return lambda job, *options: main(
        [job, "--schema", schema.name, *map(str, options)], spark
    )


@pytest.mark.parametrize(
    ("command", "table", "sql"),
    [
        (
            ["refresh-names", "--header=detect"],
            "name_gender",
            expected.NAMES_AFTER_DETECTED_HEADER,
        ),
        (["refresh-forecasts"], "weather_forecast", expected.REFRESHED_FORECASTS),
        (
            ["upsert-forecasts", "--zone=UTC"],
            "weather_forecast",
            expected.UPSERTED_FORECASTS,
        ),
        (["replicate-snapshot"], "nps_replica", expected.REPLICA_AFTER_SNAPSHOT),
        (
            ["replicate-day", *RUN_DATE_ARGS],
            "nps_replica",
            expected.REPLICA_AFTER_RUN_DATE,
        ),
        (
            ["replicate-backfill", *HALF_YEAR_ARGS],
            "nps_replica",
            expected.REPLICA_AFTER_BACKFILL,
        ),
        (
            ["nps-daily-run", *RUN_DATE_ARGS],
            "nps_summary",
            expected.REPLICATED_RUN_DATE_NPS,
        ),
        (
            ["nps-summary", *RUN_DATE_ARGS, "--table=today"],
            "today",
            expected.RUN_DATE_NPS,
        ),
        (["channel-summary"], "channel_summary", expected.CHANNEL_SUMMARY),
        (
            ["monthly-active-users"],
            "monthly_active_user_summary",
            expected.MONTHLY_ACTIVE_USERS,
        ),
        (["session-facts"], "session_fact", expected.SESSION_FACTS),
        (
            ["monthly-revenue"],
            "monthly_channel_revenue",
            expected.MONTHLY_CHANNEL_REVENUE,
        ),
        (["monthly-kpis"], "monthly_kpi_summary", expected.MONTHLY_KPIS),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "",
)
def test_job_writes_expected_table_and_is_idempotent(
    run, schema, awkward_dir, command, table, sql
):
    for name in ("nps_replica", "weather_forecast"):
        schema.table(name).publish(read_table(schema.spark, awkward_dir, name))
    for _ in range(2):
        assert run(*command, "--source", awkward_dir) == 0
        assert_matches_sql(schema.table(table).read(), awkward_dir, sql)


def test_create_table_load_files_and_publish_sql(run, schema, tmp_path, capsys):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "part.txt").write_text("note|id\na|1\nb|1\n")
    (tmp_path / "query.sql").write_text(
        "SELECT * FROM IDENTIFIER(:notes) WHERE note = :note"
    )
    create_args = "--declare=id INT, note VARCHAR(4)", "--buckets=2"
    assert run("create-table", "--table=notes", *create_args) == 0
    format_args = "--delimiter=|", "--skip-header", "--columns", "note", "id"
    load_args = "--files", tmp_path / "files", "--mode=upsert", "--order-key=note"
    assert run("load-files", "--table=notes", *load_args, *format_args) == 0

    query_args = (
        "--sql-file",
        tmp_path / "query.sql",
        "--parameter",
        "notes",
        schema.table("notes"),
    )
    assert (
        run("publish-sql", "--table=found", *query_args, "--parameter", "note", "b")
        == 0
    )
    assert (
        run("publish-sql", "--table=found", *query_args, "--parameter", "note", "a")
        == 1
    )
    assert_rows(schema.table("found").read(), [(1, "b")])

    assert run("list-retired", "--table=notes") == 0
    assert capsys.readouterr().out.count("notes.versions/") == 1


@pytest.mark.parametrize("job", ["download", "land-files"])
def test_ingests_name_files_into_table(run, schema, tmp_path, job):
    (tmp_path / "site").mkdir()
    (tmp_path / "site" / "a.csv").write_text("Name,Gender\nO'Neil,M\n")
    (tmp_path / "site" / "b.csv").write_text("Ada,F\n")
    urls = [
        (tmp_path / "site" / name).as_uri() for name in ("a.csv", "b.csv", "gone.csv")
    ]
    (tmp_path / "urls.txt").write_text("\n\n".join(urls))
    options = {
        "download": ["--url-list", tmp_path / "urls.txt", "--allow-scheme=file"],
        "land-files": ["--files", tmp_path / "site"],
    }
    assert run(job, *options[job]) == 0
    assert run("refresh-names", "--source", schema.name, "--header=detect") == 0
    assert_rows(schema.table("name_gender").read(), [("O'Neil", "M"), ("Ada", "F")])


def test_stream_upsert_ingests_new_files_regardless_of_mtime(run, schema, tmp_path):
    run("create-table", "--table=notes", "--declare=id BIGINT, v BIGINT", "--buckets=2")
    for name, data in {
        "new": {"id": [1], "v": [2]},
        "old": {"id": [1, 2], "v": [1, 1]},
    }.items():
        pq.write_table(pa.table(data), tmp_path / name)
        if name == "old":
            os.utime(tmp_path / name, (86_400, 86_400))
        assert (
            run("stream-upsert", "--table=notes", "--files", tmp_path, "--order-key=v")
            == 0
        )
    assert_rows(schema.table("notes").read(), [(1, 2), (2, 1)])


def test_source_option_accepts_schema_name(run, schema, awkward_dir):
    schema.table("nps").publish(read_table(schema.spark, awkward_dir, "nps"))
    assert (
        run(
            "nps-history",
            "--source",
            schema.name,
            *RUN_DATE_ARGS,
            "--last-date=2024-01-15",
        )
        == 0
    )
    history_df = schema.table("nps_history").read()
    actual_df = history_df.select("ymd", "total", "promoter", "detractor", "nps")
    assert_matches_sql(actual_df, awkward_dir, expected.RUN_DATE_NPS)


def test_missing_run_date_exits_with_usage_error(run):
    with pytest.raises(SystemExit) as exc_info:
        run("nps-daily-run", "--source", "raw")
    assert exc_info.value.code == 2


def test_append_rows_and_append_sql_match_columns_by_position(run, schema, tmp_path):
    (tmp_path / "query.sql").write_text("SELECT 3 AS note, 'c' AS id")
    run("create-table", "--table=notes", "--declare=id INT, note STRING")
    assert run("append-rows", "--table=notes", "--row", 1, "a", "--row", 2, "\\N") == 0
    assert run("append-sql", "--table=notes", "--sql-file", tmp_path / "query.sql") == 0
    assert_rows(schema.table("notes").read(), [(1, "a"), (2, None), (3, "c")])
