import duckdb
import pytest

from tallyloft.llm import expected, queries
from tests.support import assert_rows


@pytest.mark.parametrize("data_set", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.warc_round_trip, expected.ARCHIVED_PAGES),
        (queries.substring_dedup, expected.WITHOUT_REPEATED_WINDOWS),
        (queries.suffix_array_dedup, expected.WITHOUT_REPEATED_PASSAGES),
        (queries.source_mixing, expected.MIX_TARGETS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_reference_sql(spark, request, data_set, query, sql):
    data_dir = request.getfixturevalue(data_set)
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    cursor = connection.execute(sql)
    result_df = query(spark, data_dir).select(
        [column[0] for column in cursor.description]
    )
    assert_rows(result_df, cursor.fetchall())
