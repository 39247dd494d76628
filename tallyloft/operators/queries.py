"""General operators applied to a directory of raw tables. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloft.functions.numbers import integer_divide
from tallyloft.operators import rows
from tallyloft.sources.datasets import read_payments, read_table


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct version of each NPS response in the source or its warehouse replica."""
    return rows.union_distinct(
        read_table(spark, data_dir, name) for name in ("nps", "nps_replica")
    )


def null_safe_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``100 div amount`` and ``100 - amount`` per payment, tolerating zeros and nulls."""
    amount = F.col("amount")
    return read_payments(spark, data_dir).select(
        "sessionid",
        amount,
        integer_divide(F.lit(100), amount).alias("per_hundred"),
        F.coalesce(amount, F.lit(1)).alias("amount_or_one"),
        F.try_subtract(F.lit(100), amount).alias("change_from_hundred"),
    )
