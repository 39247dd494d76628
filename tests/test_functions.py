from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyloft.functions import dates, numbers, text
from tallyloft.functions.ordering import nulls_last, nulls_last_struct
from tests.support import collect_tuples


@pytest.mark.parametrize(
    ("part", "whole", "places", "expected"),
    [
        (23, 160, 2, "14.38"),
        (-1, 8, 0, "-13"),
        (1, 8, 0, "13"),
        (2**62, 2**62, 2, "100"),
    ],
)
def test_percent_is_exact_and_rounds_half_away_from_zero(
    frame, part, whole, places, expected
):
    df = frame("part BIGINT, whole BIGINT", [(part, whole)])
    result_df = df.select(numbers.percent(F.col("part"), F.col("whole"), places))
    assert collect_tuples(result_df) == [(Decimal(expected),)]


def test_division_by_zero_or_null_returns_null(frame):
    df = frame("value INT", [(None,), (0,), (3,), (-3,)])
    result_df = df.select(
        numbers.integer_divide(F.lit(100), F.col("value")),
        numbers.percent(F.lit(3), F.col("value")),
    )
    assert collect_tuples(result_df) == [
        (None, None),
        (None, None),
        (33, 100),
        (-33, -100),
    ]


def test_null_flag_is_neither_true_nor_false(frame):
    df = frame("flag BOOLEAN", [(True,), (False,), (None,)])
    result_df = df.select(numbers.is_false("flag"), numbers.is_not_true("flag"))
    assert collect_tuples(result_df) == [(False, False), (True, True), (False, True)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
def test_date_functions_ignore_session_time_zone(frame, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    new_york_dst_gap_df = frame(
        "ts TIMESTAMP_NTZ", [(datetime(2024, 3, 10, 2, 30, 0, 5),)]
    )
    result_df = new_york_dst_gap_df.withColumn("month", dates.month_of("ts")).select(
        dates.hour_start("ts"),
        dates.weekday("ts"),
        dates.month_label("month"),
        F.unix_micros(dates.utc_instant("ts")),
        dates.epoch_date(F.lit(1704124800)),
        dates.epoch_date(F.lit(1704124800), "Asia/Seoul"),
    )
    assert collect_tuples(result_df)[0] == (
        *(datetime(2024, 3, 10, 2), 0, "2024-03", 1710037800_000005),
        *(date(2024, 1, 1), date(2024, 1, 2)),
    )


def test_in_date_range_includes_midnight_and_excludes_next_midnight(frame):
    in_range = [(datetime(2024, 1, 15),), (datetime(2024, 1, 15, 23, 59, 59, 999_999),)]
    out_of_range = [
        (datetime(2024, 1, 14, 23, 59, 59, 999_999),),
        (datetime(2024, 1, 16),),
        (None,),
    ]
    df = frame("ts TIMESTAMP_NTZ", in_range + out_of_range)
    assert (
        collect_tuples(df.filter(dates.in_date_range("ts", date(2024, 1, 15))))
        == in_range
    )


def test_reversed_date_range_raises():
    with pytest.raises(ValueError):
        dates.date_range(date(2024, 1, 2), date(2024, 1, 1))


def test_ordering_helpers_sort_nulls_last_and_strings_by_code_point(frame):
    expected = [
        (1, "B"),
        (1, "a"),
        (1, "\uffee"),
        (1, "🎁"),
        (1, None),
        (2, "a"),
        (None, "a"),
    ]
    df = frame("number INT, word STRING", expected[::-1])
    assert collect_tuples(df.orderBy(*nulls_last("number", "word"))) == expected
    assert collect_tuples(df.orderBy(nulls_last_struct("number", "word"))) == expected


def test_quotes_column_names_with_special_characters(frame):
    df = frame("value INT", [(1,)]).toDF("odd `name`.with-dot")
    assert collect_tuples(df.select(text.named("odd `name`.with-dot"))) == [(1,)]


def test_split_lines_splits_only_on_lf_or_crlf(frame):
    df = frame("body STRING", [("a\r\n\nb\rc\r",)])
    assert collect_tuples(df.select(text.split_lines(F.col("body")))) == [
        (["a", "", "b\rc\r"],)
    ]
