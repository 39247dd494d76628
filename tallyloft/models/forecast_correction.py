"""A linear correction for early weather forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloft.analytics.forecasts import superseded_forecasts


def fit_corrections(daily_forecasts: DataFrame) -> DataFrame:
    """Fit a least-squares regression of the final forecast on the early one, per ``days_ahead``.

    ``slope`` and ``intercept`` are null if all early forecasts are equal.
    """
    has_variance = F.min("day_temp") < F.max("day_temp")
    return (
        superseded_forecasts(daily_forecasts)
        .groupBy("days_ahead")
        .agg(
            F.count("*").alias("examples"),
            F.when(has_variance, F.regr_slope("final_temp", "day_temp")).alias("slope"),
            F.when(has_variance, F.regr_intercept("final_temp", "day_temp")).alias(
                "intercept"
            ),
        )
    )
