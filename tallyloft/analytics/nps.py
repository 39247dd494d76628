"""Net promoter score from ``answers``: ``id``, ``created_at`` and ``score`` (nominally 0 to 10).

An answer can be resubmitted with a new score, so an id may have multiple rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloft.functions.dates import day_of, month_of
from tallyloft.functions.numbers import percent
from tallyloft.operators.latest import keep_latest
from tallyloft.operators.rows import filter_not_null
from tallyloft.operators.sequence import with_previous

# Standard NPS category thresholds on the 0 to 10 scale.
HIGHEST_DETRACTOR_SCORE = 6
LOWEST_PROMOTER_SCORE = 9
HIGHEST_SCORE = 10


def is_promoter() -> Column:
    return F.col("score") >= LOWEST_PROMOTER_SCORE


def is_detractor() -> Column:
    return F.col("score") <= HIGHEST_DETRACTOR_SCORE


def nps_category() -> Column:
    """Classify the score as ``promoter``, ``passive`` or ``detractor``; null for a null score."""
    category = F.when(is_promoter(), "promoter").when(is_detractor(), "detractor")
    return category.when(F.isnotnull("score"), "passive")


def net_promoter_score(promoters: Column, detractors: Column, total: Column) -> Column:
    """Return promoters minus detractors as an integer percentage; null if ``total`` is 0."""
    return percent(promoters - detractors, total).cast("int")


def with_nps(counts: DataFrame) -> DataFrame:
    """Add an ``nps`` column computed from the ``total``, ``promoter`` and ``detractor`` counts."""
    score = net_promoter_score(F.col("promoter"), F.col("detractor"), F.col("total"))
    return counts.withColumn("nps", score)


def daily_nps(answers: DataFrame) -> DataFrame:
    """Return daily ``nps`` and the distinct id counts ``total``, ``promoter`` and ``detractor``.

    An id with both a promoter and a detractor score on the same day counts as both. Pre-aggregating
    to one row per day and id replaces three distinct counts with plain counts.
    """
    return with_nps(
        filter_not_null(answers, "created_at")
        .groupBy(day_of("created_at").alias("ymd"), "id")
        .agg(
            F.bool_or(is_promoter()).alias("promotes"),
            F.bool_or(is_detractor()).alias("detracts"),
        )
        .groupBy("ymd")
        .agg(
            F.count("id").alias("total"),
            F.count(F.when(F.col("promotes"), F.col("id"))).alias("promoter"),
            F.count(F.when(F.col("detracts"), F.col("id"))).alias("detractor"),
        )
    )


def monthly_nps(answers: DataFrame) -> DataFrame:
    """Return ``answers`` and ``nps`` per ``month`` (start date), using each id's latest version."""
    total = F.count("*")
    score = net_promoter_score(
        F.count_if(is_promoter()), F.count_if(is_detractor()), total
    )
    return (
        keep_latest(
            filter_not_null(answers, "id", "created_at"),
            ["id"],
            ["created_at", "score"],
        )
        .groupBy(month_of("created_at").alias("month"))
        .agg(total.alias("answers"), score.alias("nps"))
    )


def score_distribution(answers: DataFrame) -> DataFrame:
    """Return the category and distinct id count for each score from 0 to 10, zero-filling gaps."""
    all_scores = (
        answers.sparkSession.range(0, HIGHEST_SCORE + 1, numPartitions=1)
        .select(F.col("id").cast("int").alias("score"))
        .withColumn("category", nps_category())
    )
    score_counts = (
        answers.filter(F.col("score").between(0, HIGHEST_SCORE))
        .groupBy("score")
        .agg(F.count_distinct("id").alias("answers"))
    )
    return all_scores.join(score_counts, "score", "left").fillna(0, ["answers"])


def category_changes(answers: DataFrame) -> DataFrame:
    """Count category transitions between consecutive answer versions, including unchanged ones.

    This captures the history lost by deduplicating to the latest version. Timestamp ties are broken
    by the highest score, and rows with null values are ignored.
    """
    valid_answers = filter_not_null(answers, "id", "created_at", "score")
    versions = keep_latest(valid_answers, ["id", "created_at"], ["score"])
    return (
        with_previous(versions, "id", ["created_at"], nps_category(), "from_category")
        .filter(F.isnotnull("from_category"))
        .groupBy("from_category", nps_category().alias("to_category"))
        .agg(F.count("*").alias("changes"))
    )
