"""Generic data quality checks. Each returns a small report DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloft.functions.numbers import sum_or_zero
from tallyloft.functions.ordering import nulls_last_struct
from tallyloft.functions.text import named
from tallyloft.operators.rows import union_all, filter_not_null


def union_table_reports(reports: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Union per-table reports that share a schema, prepending a ``table_name`` column."""
    return union_all(
        report.select(F.lit(name).alias("table_name"), "*") for name, report in reports
    )


def count_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return one row with the total, distinct and duplicate row counts. Nulls compare equal."""
    total = sum_or_zero("_copies")
    distinct = F.count("*")
    return (
        df.groupBy(*map(named, df.columns))
        .agg(F.count("*").alias("_copies"))
        .agg(
            total.alias("total_rows"),
            distinct.alias("distinct_rows"),
            (total - distinct).alias("surplus_rows"),
            (total == distinct).alias("passed"),
        )
    )


def key_uniqueness(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Report the most frequent ``key`` as a string, its count and the number of duplicated keys.

    Null counts as one value. Ties go to the smallest key. An empty table gives an empty report.
    """
    aliases = [f"part{index}" for index in range(len(key))]
    top_key = [F.col(f"top.key.{alias}") for alias in aliases]
    sort_key = F.struct(
        (-F.col("copies")).alias("rank"), nulls_last_struct(*aliases).alias("key")
    )
    return (
        df.groupBy(*(named(name).alias(alias) for name, alias in zip(key, aliases)))
        .agg(F.count("*").alias("copies"))
        .agg(
            F.min(sort_key).alias("top"),
            F.max("copies").alias("top_count"),
            F.count_if(F.col("copies") > 1).alias("repeated_keys"),
        )
        .filter(F.isnotnull("top_count"))
        .select(
            (top_key[0] if len(key) == 1 else F.struct(*top_key))
            .cast("string")
            .alias("top_key"),
            "top_count",
            "repeated_keys",
            (F.col("top_count") == 1).alias("passed"),
        )
    )


def freshness(df: DataFrame, time_column: str) -> DataFrame:
    """Return one row with the maximum, minimum and null count of ``time_column``."""
    timestamp = named(time_column)
    return df.agg(
        F.max(timestamp).alias("newest"),
        F.min(timestamp).alias("oldest"),
        F.count_if(timestamp.isNull()).alias("null_rows"),
    )


def daily_presence(df: DataFrame, time_column: str) -> DataFrame:
    """Count rows for every date from the earliest to the latest. Dates with no rows fail."""
    counts = (
        filter_not_null(df, time_column)
        .groupBy(named(time_column).cast("date").alias("run_date"))
        .agg(F.count("*").alias("row_count"))
    )
    has_rows = F.col("row_count") > 0
    date_spine = counts.filter(has_rows).agg(
        F.sequence(F.min("run_date"), F.max("run_date")).alias("all")
    )
    return (
        date_spine.select(F.explode("all").alias("run_date"))
        .join(counts, "run_date", "full")
        .fillna(0, ["row_count"])
        .withColumn("passed", has_rows)
    )


def daily_volume(
    df: DataFrame,
    time_column: str,
    lookback_weeks: int = 6,
    min_volume_ratio: float = 0.5,
    max_duplication_ratio: float = 1.25,
) -> DataFrame:
    """Extend :func:`daily_presence` to also fail dates with duplicate or partial loads.

    A duplicate load has more than ``max_duplication_ratio`` rows per distinct row; high volume
    alone passes. A partial load has fewer ``distinct_rows`` than ``min_volume_ratio`` times the
    baseline ``usual_rows``, the lower median for the same weekday over the preceding
    ``lookback_weeks``. Empty dates always fail and are excluded from the baseline, so an outage
    is always flagged and does not skew the results for later dates.
    """
    run_date = named(time_column).cast("date").alias("run_date")
    distinct_counts = (
        df.distinct().groupBy(run_date).agg(F.count("*").alias("distinct_rows"))
    )
    lag_days = F.col("ago")
    total = F.col("row_count")
    distinct = F.col("distinct_rows")
    prior_counts = F.sort_array(F.collect_list(F.when(lag_days > 0, distinct)))
    is_complete = F.coalesce(
        distinct >= min_volume_ratio * F.col("usual_rows"), F.lit(True)
    )
    return (
        daily_presence(df, time_column)
        .join(distinct_counts, "run_date", "left")
        .withColumn(
            "ago", F.explode(F.sequence(F.lit(0), F.lit(7 * lookback_weeks), F.lit(7)))
        )
        .groupBy(F.date_add("run_date", lag_days).alias("run_date"))
        .agg(
            F.max(F.when(lag_days == 0, total)).alias("row_count"),
            sum_or_zero(F.when(lag_days == 0, distinct)).alias("distinct_rows"),
            F.get(prior_counts, ((F.size(prior_counts) - 1) / 2).cast("int")).alias(
                "usual_rows"
            ),
        )
        .filter(total.isNotNull())
        .withColumn(
            "passed",
            (total > 0) & (total <= max_duplication_ratio * distinct) & is_complete,
        )
    )


def text_lengths(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Report the maximum length in code points and the violation count per column in ``limits``."""

    def build_report(name: str, limit: int) -> Column:
        violation_count = F.count_if(F.length(named(name)) > limit)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(limit).alias("max_length"),
            F.max(F.length(named(name))).alias("longest"),
            violation_count.alias("too_long_rows"),
            (violation_count == 0).alias("passed"),
        )

    return _aggregate_reports(
        df, [build_report(name, limit) for name, limit in limits.items()]
    )


def column_counts(df: DataFrame) -> DataFrame:
    """Report the total, non-null and exact distinct counts for each column."""

    def build_report(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("total_rows"),
            F.count(named(name)).alias("non_null"),
            F.count_distinct(named(name)).alias("distinct_values"),
        )

    return _aggregate_reports(df, [build_report(name) for name in df.columns])


def preview_values(df: DataFrame, column: str, limit: int = 10) -> DataFrame:
    """Return up to ``limit`` arbitrary distinct values of ``column``. Null counts as a value."""
    return df.select(named(column)).distinct().limit(limit)


def _aggregate_reports(df: DataFrame, reports: Sequence[Column]) -> DataFrame:
    return df.agg(F.array(*reports).alias("reports")).select(F.inline("reports"))
