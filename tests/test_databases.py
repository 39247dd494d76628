"""Tests for JDBC extraction, using an embedded Derby database in Spark's JVM (no server needed)."""

import json
from contextlib import closing
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameReader

from tallyloft.cli import main
from tallyloft.plans.replication import Replication
from tallyloft.sources.databases import DatabaseTable
from tests.support import ANSWER_SCHEMA, assert_rows

DAY = date(2024, 1, 15)
ROWS_ON_DAY = [
    (1, datetime(2024, 1, 15), 9),
    (1, datetime(2024, 1, 15), 9),
    (None, datetime(2024, 1, 15, 12), None),
    (900, datetime(2024, 1, 15, 23, 59, 59, 999_999), 3),
]
ROWS_OUTSIDE_DAY = [
    (-(2**62), datetime(2024, 1, 14, 23, 59, 59, 999_999), 1),
    (2**62, datetime(2024, 1, 16), 2),
    (5, datetime(2024, 3, 10, 4, 30, 0, 120), 2),
    (None, None, None),
]
EDGE_CASE_WORDS = [None, "", " ", "a", "a ", "A", "O'Neil", 'a|"b"\r\n', "é🎁", "\\"]
WORDS = [
    (word, n)
    for n, word in enumerate([*EDGE_CASE_WORDS, *(f"{n:03x}0" for n in range(200))])
]
# Dummy password used to check that credentials do not leak.
PASSWORD = "made-up-password"


@pytest.fixture(scope="module")
def source(spark):
    url = "jdbc:derby:memory:answers"
    connection = spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    statement = connection.createStatement()
    statement.execute(
        'CREATE TABLE answers ("id" BIGINT, "created_at" TIMESTAMP, "score" INT)'
    )
    insert = connection.prepareStatement("INSERT INTO answers VALUES (?, ?, ?)")
    for row in ROWS_ON_DAY + ROWS_OUTSIDE_DAY:
        for position, value in enumerate(row, 1):
            insert.setString(position, None if value is None else str(value))
        insert.execute()
    statement.execute('CREATE TABLE words ("word" VARCHAR(40), "place" INT)')
    insert = connection.prepareStatement("INSERT INTO words VALUES (?, ?)")
    for word, index in WORDS:
        insert.setString(1, word)
        insert.setInt(2, index)
        insert.execute()
    connection.close()
    return DatabaseTable(
        spark, {"url": url, "password": PASSWORD}, "answers", ANSWER_SCHEMA, "id"
    )


@pytest.mark.parametrize(
    ("slice_by", "slices"), [("id", 1), ("id", 5), ("score", 3), ("score", 99)]
)
def test_partitioned_read_returns_each_row_once(source, slice_by, slices):
    assert_rows(
        replace(source, slice_by=slice_by, slices=slices).snapshot(),
        ROWS_ON_DAY + ROWS_OUTSIDE_DAY,
    )


def test_snapshot_has_one_partition_per_slice_plus_one_for_nulls(source):
    assert source.snapshot().rdd.getNumPartitions() == source.slices + 1


def test_explicit_bounds_define_partitions(source):
    df = replace(source, bounds=[900, 2, 2]).snapshot()
    ids_by_partition = [(0, None), (1, -(2**62)), (1, 1), (2, 5), (3, 900), (3, 2**62)]
    assert_rows(
        df.selectExpr("spark_partition_id()", "id").distinct(), ids_by_partition
    )
    assert_rows(df, ROWS_ON_DAY + ROWS_OUTSIDE_DAY)


def test_date_filter_is_pushed_down_to_database(source):
    df = source.between("created_at", DAY, DAY)
    assert_rows(df, ROWS_ON_DAY)
    assert "Filter" not in df._jdf.queryExecution().optimizedPlan().toString()
    assert_rows(source.between("created_at", date(2020, 1, 1), date(2020, 1, 1)), [])


def test_password_is_not_exposed_in_query_plan_or_repr(source):
    assert (
        PASSWORD
        not in repr(source) + source.snapshot()._jdf.queryExecution().toString()
    )


def test_replication_reads_directly_from_database(source, schema):
    target = schema.table("answers")
    target.create(ANSWER_SCHEMA)
    Replication(source, target).days(DAY)
    assert_rows(target.read(), set(ROWS_ON_DAY))
    Replication(source, target).snapshot()
    assert_rows(target.read(), ROWS_ON_DAY + ROWS_OUTSIDE_DAY)


def test_cli_reads_jdbc_options_from_file(spark, source, schema, tmp_path):
    (tmp_path / "source.json").write_text(json.dumps(source.connection))
    schema.table("nps_replica").create(ANSWER_SCHEMA)
    source_args = [
        "--source=app",
        "--source-table=answers",
        f"--jdbc-options={tmp_path}/source.json",
    ]
    assert (
        main(["replicate-snapshot", f"--schema={schema.name}", *source_args], spark)
        == 0
    )
    assert_rows(schema.table("nps_replica").read(), ROWS_ON_DAY + ROWS_OUTSIDE_DAY)


@pytest.mark.parametrize(
    "slicing", [{"slices": 4}, {"slices": 1}, {"bounds": ["a", "a ", "B"]}]
)
def test_string_partitioning_returns_each_row_once(source, slicing):
    words_source = replace(
        source, name="words", columns="word STRING, place INT", slice_by="word"
    )
    df = replace(words_source, **slicing).snapshot()
    assert_rows(df, WORDS)
    max_size_df = (
        df.selectExpr("spark_partition_id()").groupBy(1).count().agg({"count": "max"})
    )
    assert max_size_df.first()[0] <= 1.2 * len(WORDS) / slicing.get("slices", 1)


def test_string_partitioning_produces_no_sql_warnings(spark, source, monkeypatch):
    subqueries = []
    original_jdbc = DataFrameReader.jdbc

    def spy_jdbc(reader, url, subquery, **options):
        subqueries.append(subquery)
        return original_jdbc(reader, url, subquery, **options)

    monkeypatch.setattr(DataFrameReader, "jdbc", spy_jdbc)
    replace(source, name="words", columns="word STRING", slice_by="word").snapshot()
    (histogram_query,) = [subquery for subquery in subqueries if "GROUP BY" in subquery]
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(source.connection["url"])
    ) as conn:
        result = conn.createStatement().executeQuery(f"SELECT * FROM {histogram_query}")
        assert result.next()
        assert result.getWarnings() is None


def test_string_partitioning_supports_column_shorter_than_prefix(spark, source):
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(source.connection["url"])
    ) as conn:
        conn.createStatement().execute('CREATE TABLE codes ("code" VARCHAR(2))')
        conn.createStatement().execute("INSERT INTO codes VALUES 'ka', 'ko', 'k', NULL")
    codes_source = replace(source, name="codes", columns="code STRING", slice_by="code")
    assert_rows(codes_source.snapshot(), [("ka",), ("ko",), ("k",), (None,)])


def test_rejects_sql_injection_in_bounds(source):
    words_source = replace(source, name="words", columns="word STRING", slice_by="word")
    with pytest.raises(ValueError, match="bound"):
        replace(words_source, bounds=["' OR ''='"]).snapshot()


def test_cli_replicates_arbitrary_table_with_custom_csv_format(
    spark, source, schema, tmp_path
):
    (tmp_path / "source.json").write_text(json.dumps(source.connection))
    command = [
        *[
            "replicate-table",
            f"--schema={schema.name}",
            "--table=words",
            "--source=app",
        ],
        *[
            "--source-table=words",
            f"--jdbc-options={tmp_path}/source.json",
            "--mode=upsert",
        ],
        *["--primary-key=place", "--order-key=word", "--slice-by=word", "--slices=3"],
        *["--delimiter=|", "--skip-header", "--csv-option", "compression", "gzip"],
    ]
    assert main(command, spark) == 1
    schema.table("words").create("word STRING, place INT")
    for _ in range(2):
        assert main(command, spark) == 0
        assert_rows(schema.table("words").read(), WORDS)
