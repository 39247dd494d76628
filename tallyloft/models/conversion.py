"""Predict the probability that a session converts to a payment.

The probability is the channel's conversion rate multiplied by an hour lift and a user lift. Each
lift is the ratio of observed to expected payments, shrunk toward 1 by empirical Bayes: the less
variation there is beyond sampling noise, the stronger the shrinkage. Training therefore needs only
a few grouped sums, and the model is a set of lookup tables that scales to any number of users.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloft.analytics.sessions import complete_visits
from tallyloft.functions.dates import midnight
from tallyloft.functions.numbers import sum_or_zero
from tallyloft.operators.joins import lookup_join, salted_lookup_join
from tallyloft.storage import materialize

LIFT_FACTORS = ("hour", "userid")
# Each channel's rate is smoothed with this many pseudo-visits at the overall rate.
PRIOR_VISITS = 20
LOWEST_PROBABILITY = 1e-9
HIGHEST_PROBABILITY = 0.999


@dataclass(frozen=True)
class ConversionModel:
    """An overall conversion rate and, per factor, a table mapping its values to a ``lift``."""

    overall_rate: float
    lifts: tuple[tuple[str, DataFrame], ...] = ()

    def score(self, visits: DataFrame) -> DataFrame:
        """Add a ``probability`` column. Values not seen in training get a lift of 1."""
        scored = visits.withColumn("probability", F.lit(self.overall_rate))
        for factor, lifts in self.lifts:
            adjusted = F.col("probability") * F.coalesce("lift", F.lit(1.0))
            if factor == "userid":
                scored = salted_lookup_join(scored, lifts, factor, visits, "left")
            else:
                scored = lookup_join(scored, lifts, factor, "left")
            scored = scored.withColumn("probability", adjusted).drop("lift")
        capped = F.least("probability", F.lit(HIGHEST_PROBABILITY))
        return scored.withColumn(
            "probability", F.greatest(capped, F.lit(LOWEST_PROBABILITY))
        )

    def with_lifts(self, factor: str, lifts: DataFrame) -> ConversionModel:
        return replace(self, lifts=(*self.lifts, (factor, lifts)))


def fit_conversion_model(visits: DataFrame) -> ConversionModel:
    """Fit a model on ``visits`` with the columns ``channel``, ``hour``, ``userid`` and ``paid``."""
    visit_counts = materialize(
        visits.groupBy("channel", *LIFT_FACTORS).agg(
            F.count("*").alias("visits"), F.count_if("paid").alias("paid_visits")
        ),
        "conversion-cells",
    )
    n_visits, n_paid = visit_counts.agg(
        sum_or_zero("visits"), sum_or_zero("paid_visits")
    ).first()
    rate = (n_paid + 0.5) / (n_visits + 1)
    channel_rate = (F.sum("paid_visits") + PRIOR_VISITS * rate) / (
        F.sum("visits") + PRIOR_VISITS
    )
    channel_lifts = visit_counts.groupBy("channel").agg(
        (channel_rate / rate).alias("lift")
    )
    model = ConversionModel(rate).with_lifts(
        "channel", materialize(channel_lifts, "lifts")
    )
    for factor in LIFT_FACTORS:
        model = model.with_lifts(factor, _fit_lifts(model.score(visit_counts), factor))
    return model


def score_later_sessions(
    channels: DataFrame, times: DataFrame, payments: DataFrame, cutoff: date
) -> DataFrame:
    """Train on the visits before ``cutoff`` and predict ``probability`` for the remaining ones."""
    visits = materialize(complete_visits(channels, times, payments), "visits")
    visits = visits.withColumn("hour", F.hour("ts"))
    is_train = F.col("ts") < midnight(cutoff)
    scored = fit_conversion_model(visits.filter(is_train)).score(
        visits.filter(~is_train)
    )
    return scored.select("sessionid", "userid", "channel", "ts", "paid", "probability")


def _fit_lifts(scored_counts: DataFrame, factor: str) -> DataFrame:
    """Estimate each ``factor`` value's lift as the gamma posterior mean of observed / expected.

    The prior variance is estimated by the method of moments, weighted so that a very large account
    has no more influence than any other account with ample data.
    """
    probability = F.col("probability")
    totals = materialize(
        scored_counts.groupBy(factor).agg(
            F.sum("paid_visits").alias("observed"),
            F.sum(F.col("visits") * probability).alias("expected"),
            F.sum(F.col("visits") * probability * (1 - probability)).alias("noise"),
        ),
        "lifts",
    )
    observed = F.col("observed")
    expected = F.col("expected")
    weight = (1 + expected) ** -2
    excess_variance = F.sum(weight * ((observed - expected) ** 2 - F.col("noise")))
    (prior_variance,) = totals.agg(
        F.try_divide(excess_variance, F.sum(weight * expected**2))
    ).first()
    prior_variance = max(prior_variance or 0.0, 0.0)
    lift = (1 + prior_variance * observed) / (1 + prior_variance * expected)
    return totals.select(factor, lift.alias("lift"))
