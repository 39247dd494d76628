"""Helpers for filtering and combining DataFrame rows."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloft.functions.text import named


def empty_dataframe(spark: SparkSession, columns: StructType) -> DataFrame:
    """Create a DataFrame with the given ``columns`` that the optimizer knows is empty."""
    null_cols = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in columns
    )
    return spark.range(0).select(*null_cols).limit(0)


def filter_not_null(df: DataFrame, *col_names: str) -> DataFrame:
    """Drop rows with a null in any named column. Unlike ``dropna``, this supports pushdown."""
    return df.filter(
        reduce(operator.and_, (named(name).isNotNull() for name in col_names))
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``where`` but without predicate pushdown, for expensive computed columns.

    Spark pushes a filter below upstream projections by inlining their expressions, which would
    parse each row many times. A generator that emits zero or one rows is not pushed down.
    """
    filter_generator = F.explode(F.when(condition, F.array(F.lit(True))))
    return df.withColumn("_keep", filter_generator).drop("_keep")


def distinct_anti_join(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` with no match in ``existing_df``.

    Rows are compared on all columns of ``df``, and nulls never match. A native anti join would be
    pushed below the distinct, where hot keys have not yet been deduplicated.
    """
    flagged_df = existing_df.select(
        *map(named, df.columns), F.lit(True).alias("_known")
    )
    unmatched_df = (
        df.distinct().join(flagged_df, df.columns, "left").filter(F.isnull("_known"))
    )
    return unmatched_df.drop("_known")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions across all cores before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_distinct(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by position and deduplicate. Column names come from the first DataFrame."""
    return reduce(DataFrame.union, dfs).distinct()
