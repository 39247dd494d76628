"""Reports over a directory of raw tables. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloft.analytics import (
    attribution,
    engagement,
    forecasts,
    identity,
    journeys,
    nps,
    revenue,
    sketches,
    traffic,
)
from tallyloft.sources.datasets import (
    channels,
    read_payments,
    read_table,
    read_session_tables,
    times,
)
from tallyloft.sources.forecasts import flatten_responses
from tallyloft.warehouse.tables import Schema

PAID_CHANNELS = ("paid_search", "video_ads", "display_ads", "검색광고")


def first_last_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-touch and last-touch channel of each user."""
    return attribution.first_last_channel(
        channels(spark, data_dir), times(spark, data_dir)
    )


def user_session_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user's visits in chronological and reverse order."""
    return attribution.user_session_sequence(
        channels(spark, data_dir), times(spark, data_dir)
    )


def user_session_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit with its user's first and last channel."""
    return attribution.user_session_touches(
        channels(spark, data_dir), times(spark, data_dir)
    )


def touch_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per channel under first-touch and last-touch attribution."""
    return attribution.touch_revenue_attribution(*read_session_tables(spark, data_dir))


def attribution_tie_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose first or last channel depends on how timestamp ties are broken."""
    return attribution.attribution_tie_audit(
        channels(spark, data_dir), times(spark, data_dir)
    )


def channel_removal_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion probability with and without each channel (its removal effect)."""
    return journeys.removal_effects(
        journeys.channel_steps(*read_session_tables(spark, data_dir))
    )


def channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between channels, and how many of them converted."""
    return journeys.channel_steps(*read_session_tables(spark, data_dir))


def top_users_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by gross revenue."""
    return revenue.top_users_by_revenue(
        channels(spark, data_dir), read_payments(spark, data_dir)
    )


def top_users_per_channel_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by gross revenue for each month and channel."""
    return revenue.top_users_per_channel_month(*read_session_tables(spark, data_dir))


def channel_refund_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each channel's payments by refund flag, showing the impact of null flags."""
    return revenue.channel_refund_summary(
        channels(spark, data_dir), read_payments(spark, data_dir)
    )


def first_purchase_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions and days before each user's first payment."""
    return revenue.first_purchase_lag(*read_session_tables(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, 7-day and 30-day active user counts."""
    return engagement.rolling_active_users(
        channels(spark, data_dir), times(spark, data_dir)
    )


def monthly_user_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, retained, returned and lost (churned) users per month."""
    return engagement.monthly_user_growth(
        channels(spark, data_dir), times(spark, data_dir)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention by acquisition month and channel."""
    return engagement.cohort_retention(
        channels(spark, data_dir), times(spark, data_dir)
    )


def monthly_volume_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each month to a low, medium or high volume band by session count."""
    return traffic.monthly_volume_band(times(spark, data_dir))


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of day with the most sessions."""
    return traffic.peak_hour(times(spark, data_dir))


def peak_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday and hour combination with the most sessions."""
    return traffic.peak_weekday_hour(times(spark, data_dir))


def listed_channel_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid-channel sessions with a non-null userid."""
    return traffic.filter_sessions_by_channel(channels(spark, data_dir), PAID_CHANNELS)


def month_channel_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions for every month and catalog channel, zero-filling gaps."""
    catalog = read_table(spark, data_dir, "channel_catalog")
    return traffic.month_channel_grid(
        channels(spark, data_dir), times(spark, data_dir), catalog
    )


def user_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by shared sessions."""
    return identity.identity_groups(channels(spark, data_dir))


def shared_session_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of accounts that appear in the same session."""
    return identity.shared_session_pairs(channels(spark, data_dir))


def daily_nps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily net promoter score."""
    return nps.daily_nps(read_table(spark, data_dir, "nps"))


def nps_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count answers for each score from 0 to 10."""
    return nps.score_distribution(read_table(spark, data_dir, "nps"))


def nps_category_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between promoter, passive and detractor for resubmitted answers."""
    return nps.category_changes(read_table(spark, data_dir, "nps"))


def forecast_revision_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how much earlier forecasts differ from the final one, by lead time in days."""
    responses = read_table(spark, data_dir, "forecast_responses")
    return forecasts.revision_by_lead(flatten_responses(responses))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily user sketches per channel and estimate monthly active users from them."""
    sketch_table = Schema.scratch(spark).table("daily_user_sketches")
    sketch_table.publish(
        sketches.daily_user_sketches(channels(spark, data_dir), times(spark, data_dir))
    )
    return sketches.monthly_users_from_sketches(sketch_table.read())


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts with at least 2% of a channel's traffic."""
    return sketches.heavy_hitter_users(channels(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of payment amounts per channel."""
    return sketches.amount_quantiles(
        channels(spark, data_dir), read_payments(spark, data_dir)
    )
