"""Approximate weighted quantiles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloft.operators.joins import lookup_join
from tallyloft.storage import materialize

POINTS_PER_SKETCH = 500
SKETCH_ACCURACY = 10_000


def weighted_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    weight: Column,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return each group's ``total_weight`` and one column per named quantile of ``value_col``.

    ``weight`` must be a positive integer. Each quantile is an actual value from the group, with a
    rank error of at most about 0.1% of the total weight.

    Spark's quantile sketch does not support weights, and replicating rows could grow the data
    without bound. Instead, weights are decomposed into powers of two, with one sketch per power.
    Evenly spaced points from the sketches are then merged: at most 63 x 500 rows per group.
    """
    highest_bit = F.length(F.bin("_weight")) - 1
    midpoints = [
        (index + 0.5) / POINTS_PER_SKETCH for index in range(POINTS_PER_SKETCH)
    ]
    ranks = F.expr(f"array({', '.join(f'{rank}D' for rank in midpoints)})")
    value_weights = materialize(
        df.groupBy(group_col, value_col).agg(F.sum(weight).alias("_weight")), "values"
    )
    sketch_points = (
        value_weights.withColumn("_bit", F.explode(F.sequence(F.lit(0), highest_bit)))
        .filter(F.getbit("_weight", "_bit") == 1)
        .groupBy(group_col, "_bit")
        .agg(
            F.expr("shiftleft(count(*), _bit)").alias("_mass"),
            F.percentile_approx(value_col, ranks, SKETCH_ACCURACY).alias("_points"),
        )
        .select(group_col, "_mass", F.posexplode("_points").alias("_index", value_col))
    )
    group_window = Window.partitionBy(group_col)
    point_mass = F.col("_mass") / POINTS_PER_SKETCH
    cdf = F.sum(point_mass).over(group_window.orderBy(value_col)) / F.sum(
        point_mass
    ).over(group_window)
    estimates = (
        sketch_points.withColumn("_share", cdf)
        .groupBy(group_col)
        .agg(
            F.sum(F.when(F.col("_index") == 0, F.col("_mass"))).alias("total_weight"),
            *(
                F.coalesce(
                    F.min(F.when(F.col("_share") >= quantile, F.col(value_col))),
                    F.max(value_col),
                ).alias(name)
                for name, quantile in quantiles.items()
            ),
        )
    )

    # The sketch stores doubles, which round integers beyond 2^53, so look up the original value.
    def recover_original_value(name: str) -> Column:
        matches_estimate = F.col("_real").cast("double") == F.col(name).cast("double")
        return F.min(F.when(matches_estimate, F.col("_real"))).alias(name)

    return (
        lookup_join(
            value_weights.select(group_col, F.col(value_col).alias("_real")),
            estimates,
            group_col,
        )
        .groupBy(group_col, "total_weight")
        .agg(*map(recover_original_value, quantiles))
    )
