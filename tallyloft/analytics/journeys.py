"""Multi-touch attribution with a Markov chain over channels.

Each user's visits are split into paths after every conversion (a visit with a payment). A path runs
from the start state through its channels and either converts or drops off. A channel's removal
effect is the decrease in conversion probability when every path that enters it drops off; see
Anderl et al., "Mapping the Customer Journey" (2016).

All removal effects are derived from the fundamental matrix N, where N[a, b] is the expected number
of visits to b starting from a. A path reaches c with probability N[start, c] / N[c, c], and N also
gives the probability of converting from c. The removal effect of c is the product of the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloft.analytics.attribution import VISIT_ORDER_COLUMNS
from tallyloft.analytics.sessions import complete_visits
from tallyloft.functions.numbers import sum_or_zero
from tallyloft.operators.joins import lookup_join
from tallyloft.operators.sequence import with_previous
from tallyloft.storage import materialize

# Convergence threshold: unfinished paths below this probability are negligible in double precision.
_PROBABILITY_TOLERANCE = 1e-13


def channel_steps(
    channels: DataFrame, times: DataFrame, payments: DataFrame
) -> DataFrame:
    """Count transitions from ``origin`` to ``channel``, and how many of them converted.

    ``origin`` is null for the first step of a path. Visits with null values are ignored, and
    duplicate rows are counted once.
    """
    visits = complete_visits(channels, times, payments)
    unconverted_channel = F.when(~F.col("paid"), F.col("channel"))
    return (
        with_previous(
            visits, "userid", VISIT_ORDER_COLUMNS, unconverted_channel, "origin"
        )
        .groupBy("origin", "channel")
        .agg(F.count("*").alias("steps"), F.count_if("paid").alias("paid_steps"))
    )


def removal_effects(transition_counts: DataFrame) -> DataFrame:
    """Compute the conversion probability with and without each channel in ``transition_counts``."""
    transition_counts = materialize(transition_counts, "channel-steps")
    num_paths, num_conversions = transition_counts.agg(
        sum_or_zero(F.when(F.isnull("origin"), F.col("steps"))),
        sum_or_zero("paid_steps"),
    ).first()
    states = transition_counts.groupBy("channel").agg(
        F.sum("steps").alias("visits"),
        (F.sum("paid_steps") / F.sum("steps")).alias("pays"),
    )
    origin_visits = states.select(F.col("channel").alias("origin"), "visits")
    transition_probs = lookup_join(transition_counts, origin_visits, "origin").select(
        "origin", "channel", (F.col("steps") / F.col("visits")).alias("chance")
    )
    lost_conversions = F.col("visits") / F.col("returns") * F.col("pays_in_the_end")
    return _solve_markov_chain(states, transition_probs).select(
        "channel",
        F.lit(num_conversions / max(num_paths, 1)).alias("paid_chance"),
        (
            F.greatest(
                num_conversions - F.greatest(lost_conversions, F.lit(0.0)), F.lit(0.0)
            )
            / num_paths
        ).alias("paid_chance_without"),
    )


def _solve_markov_chain(states: DataFrame, transition_probs: DataFrame) -> DataFrame:
    """Add N's diagonal (``returns``) and the eventual conversion probability (``pays_in_the_end``).

    For the transition matrix Q, N = (I + Q)(I + Q^2)(I + Q^4)... Every path terminates, so the powers
    of Q converge to zero. One sparse table holds the partial product and the next power for channel
    pairs connected by a path. Each iteration doubles the path length covered.
    """
    columns = ["origin", "channel", "expected", "chance"]
    identity = states.select("channel", "channel", F.lit(1.0), F.lit(0.0)).toDF(
        *columns
    )
    chain = _sum_matrix_terms(
        identity.unionByName(transition_probs.withColumn("expected", F.lit(0.0)))
    )
    while not chain.filter(F.col("chance") > _PROBABILITY_TOLERANCE).isEmpty():
        q_power = (
            chain.filter(F.col("chance") > 0)
            .drop("expected")
            .toDF("via", "channel", "onward")
        )
        joined = chain.withColumnRenamed("channel", "via").join(q_power, "via")
        products = joined.selectExpr(
            "origin", "channel", "expected * onward", "chance * onward"
        )
        chain = _sum_matrix_terms(
            chain.withColumn("chance", F.lit(0.0)).union(products)
        )
    is_diagonal = F.col("origin") == F.col("channel")
    solution = (
        lookup_join(chain, states, "channel")
        .groupBy("origin")
        .agg(
            F.sum(F.when(is_diagonal, F.col("expected"))).alias("returns"),
            F.sum(F.col("expected") * F.col("pays")).alias("pays_in_the_end"),
        )
    )
    return states.join(solution.withColumnRenamed("origin", "channel"), "channel")


def _sum_matrix_terms(terms: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("expected", "chance"))
    return materialize(terms.groupBy("origin", "channel").agg(*sum_exprs), "chain")
