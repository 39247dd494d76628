"""Predict which existing users will be active next month."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloft.analytics.sessions import explode_active_days, user_activity_bitmaps
from tallyloft.functions.dates import midnight
from tallyloft.storage import materialize, materialized

RECENT_WINDOWS = (7, 30, 90)
FEATURES = ("idle", "tenure", "days", *(f"days_in_{days}" for days in RECENT_WINDOWS))
# Regularization strength as an equivalent number of examples, so it matters on small training sets.
PRIOR_EXAMPLES = 2
SECONDS_PER_DAY = 86_400


def predict_returns(channels: DataFrame, times: DataFrame, month: date) -> DataFrame:
    """Return the visit ``probability`` and ``returned`` label in ``month`` for users seen earlier.

    A logistic regression is trained on the previous month's features and labels, so no data from
    ``month`` onward leaks into the model.
    """
    month = month.replace(day=1)
    previous_month = (month - timedelta(days=1)).replace(day=1)
    activity = explode_active_days(
        materialize(user_activity_bitmaps(channels, times), "calendars")
    )
    with materialized(
        _build_user_features(activity, previous_month), "histories"
    ) as train_df:
        probability = _fit_return_model(train_df)
    return _build_user_features(activity, month).select(
        "userid", "returned", probability.alias("probability")
    )


def _build_user_features(activity: DataFrame, month: date) -> DataFrame:
    """Build log-scaled user features as of the start of ``month``, plus its ``returned`` label."""
    month_start = midnight(month)
    days_ago = F.datediff(month_start.cast("date"), "day")
    idle_seconds = (month_start - F.max(F.when(days_ago > 0, F.col("last_ts")))).cast(
        "long"
    )
    recent_activity_features = (
        F.log1p(F.count_if(days_ago.between(1, days))).alias(f"days_in_{days}")
        for days in RECENT_WINDOWS
    )
    return (
        activity.groupBy("userid")
        .agg(
            F.log1p(idle_seconds / SECONDS_PER_DAY).alias("idle"),
            F.log1p(F.max(days_ago)).alias("tenure"),
            F.log1p(F.count_if(days_ago > 0)).alias("days"),
            *recent_activity_features,
            F.bool_or(F.trunc("day", "month") == month_start.cast("date")).alias(
                "returned"
            ),
        )
        .filter(F.isnotnull("idle"))
    )


def _fit_return_model(train_df: DataFrame) -> Column:
    """Fit the model and return its predicted probability as an expression over the features.

    If either class is missing from the training data, fall back to ranking users by recency.
    """
    class_counts = train_df.agg(
        F.count_if("returned"), F.count_if(~F.col("returned"))
    ).first()
    if not all(class_counts):
        return 1 / (1 + F.col("idle"))
    features_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(train_df)
    model = LogisticRegression(
        regParam=PRIOR_EXAMPLES / sum(class_counts), maxIter=50, tol=1e-4
    ).fit(features_df.withColumn("label", F.col("returned").cast("double")))
    # Round off floating-point noise caused by summation order so that reruns are reproducible.
    terms = (
        round(float(w), 6) * F.col(name)
        for name, w in zip(FEATURES, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, 6)))))
