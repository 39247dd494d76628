"""Check each query that has an exact result against its reference SQL in DuckDB."""

import pytest

from tallyloft.analytics import expected as analytics_sql
from tallyloft.analytics import queries as analytics
from tallyloft.errors import LoadError
from tallyloft.models import expected as models_sql
from tallyloft.models import queries as models
from tallyloft.operators import expected as operators_sql
from tallyloft.operators import queries as operators
from tallyloft.plans import expected as plans_sql
from tallyloft.plans import queries as plans
from tallyloft.quality import expected as quality_sql
from tallyloft.quality import queries as quality
from tallyloft.sources import expected as sources_sql
from tallyloft.sources import queries as sources
from tallyloft.streaming import expected as streaming_sql
from tallyloft.streaming import queries as streaming
from tallyloft.warehouse import expected as warehouse_sql
from tallyloft.warehouse import queries as warehouse
from tests.support import assert_matches_sql

EXPECTED = {
    plans.monthly_channel_revenue: plans_sql.MONTHLY_CHANNEL_REVENUE,
    plans.monthly_active_users: plans_sql.MONTHLY_ACTIVE_USERS,
    plans.monthly_kpi_summary: plans_sql.MONTHLY_KPIS,
    plans.session_fact_build: plans_sql.SESSION_FACTS,
    plans.publish_summary: plans_sql.DAILY_SESSIONS,
    plans.refresh_date_range: plans_sql.REFRESHED_NPS_HISTORY,
    plans.custom_transform: plans_sql.TRIMMED_NAMES,
    plans.job_channel_summary: plans_sql.CHANNEL_SUMMARY,
    plans.job_nps_summary: plans_sql.RUN_DATE_NPS,
    plans.job_csv_refresh: plans_sql.NAMES_AFTER_FIRST_LINE,
    plans.job_csv_refresh_detect_header: plans_sql.NAMES_AFTER_DETECTED_HEADER,
    plans.job_forecast_refresh: plans_sql.REFRESHED_FORECASTS,
    plans.job_forecast_upsert: plans_sql.UPSERTED_FORECASTS,
    plans.job_snapshot_replicate: plans_sql.REPLICA_AFTER_SNAPSHOT,
    plans.job_incremental_replicate: plans_sql.REPLICA_AFTER_RUN_DATE,
    plans.job_bucketed_replicate: plans_sql.REPLICA_AFTER_RUN_DATE,
    plans.job_replicate_backfill: plans_sql.REPLICA_AFTER_BACKFILL,
    plans.job_replica_repair: plans_sql.REPLICA_AFTER_REPAIR,
    plans.job_nps_daily_run: plans_sql.REPLICATED_RUN_DATE_NPS,
    warehouse.bulk_append: warehouse_sql.APPENDED_ANSWERS,
    warehouse.bulk_replace: warehouse_sql.REPLACED_ANSWERS,
    warehouse.upsert_latest: warehouse_sql.UPSERTED_ANSWERS,
    warehouse.column_defaults: warehouse_sql.REGISTERED_CHANNELS,
    warehouse.pii_safe_view: warehouse_sql.GENDERS_WITHOUT_NAMES,
    warehouse.quoted_identifiers: warehouse_sql.CHANNEL_AUDIENCES,
    warehouse.parameterized_sql: warehouse_sql.ANSWERS_PER_HOUR,
    analytics.first_last_channel: analytics_sql.FIRST_LAST_CHANNEL,
    analytics.user_session_sequence: analytics_sql.USER_SESSION_SEQUENCE,
    analytics.user_session_touches: analytics_sql.USER_SESSION_TOUCHES,
    analytics.touch_revenue_attribution: analytics_sql.TOUCH_REVENUE_ATTRIBUTION,
    analytics.attribution_tie_audit: analytics_sql.ATTRIBUTION_TIES,
    analytics.channel_transitions: analytics_sql.CHANNEL_TRANSITIONS,
    analytics.top_users_by_revenue: analytics_sql.TOP_USERS_BY_REVENUE,
    analytics.top_users_per_channel_month: analytics_sql.TOP_USERS_PER_CHANNEL_MONTH,
    analytics.channel_refund_summary: analytics_sql.CHANNEL_REFUND_SUMMARY,
    analytics.first_purchase_lag: analytics_sql.FIRST_PURCHASE_LAG,
    analytics.rolling_active_users: analytics_sql.ROLLING_ACTIVE_USERS,
    analytics.monthly_user_growth: analytics_sql.MONTHLY_USER_GROWTH,
    analytics.cohort_retention: analytics_sql.COHORT_RETENTION,
    analytics.monthly_volume_band: analytics_sql.MONTHLY_VOLUME_BAND,
    analytics.peak_hour: analytics_sql.PEAK_HOUR,
    analytics.peak_weekday_hour: analytics_sql.PEAK_WEEKDAY_HOUR,
    analytics.listed_channel_sessions: analytics_sql.PAID_CHANNEL_SESSIONS,
    analytics.month_channel_grid: analytics_sql.MONTH_CHANNEL_GRID,
    analytics.shared_session_pairs: analytics_sql.SHARED_SESSION_PAIRS,
    analytics.daily_nps: analytics_sql.DAILY_NPS,
    analytics.nps_score_distribution: analytics_sql.SCORE_DISTRIBUTION,
    analytics.nps_category_changes: analytics_sql.CATEGORY_CHANGES,
    analytics.forecast_revision_by_lead: analytics_sql.FORECAST_REVISION_BY_LEAD,
    quality.check_duplicate_rows: quality_sql.DUPLICATE_ROWS,
    quality.check_key_unique: quality_sql.KEY_UNIQUENESS,
    quality.check_freshness: quality_sql.FRESHNESS,
    quality.check_max_length: quality_sql.TEXT_LENGTHS,
    quality.check_non_empty: quality_sql.DAILY_PRESENCE,
    quality.check_daily_volume: quality_sql.DAILY_VOLUME,
    quality.check_channel_catalog: quality_sql.UNCATALOGUED_CHANNELS,
    quality.check_session_links: quality_sql.SESSION_INTEGRITY,
    quality.check_replica_drift: quality_sql.REPLICA_DRIFT,
    quality.check_csv_lines: quality_sql.INVALID_LINES,
    quality.check_forecast_responses: quality_sql.RESPONSE_VERDICTS,
    quality.column_count_profile: quality_sql.COLUMN_COUNTS,
    operators.union_distinct: operators_sql.ALL_ANSWER_VERSIONS,
    operators.null_safe_arithmetic: operators_sql.AMOUNT_ARITHMETIC,
    sources.forecast_flatten_local: sources_sql.FORECASTS_IN_SEOUL,
    sources.csv_export: sources_sql.EXPORTED_SESSIONS,
    models.forecast_correction_model: models_sql.FORECAST_CORRECTIONS,
    streaming.stream_upsert_latest: streaming_sql.LATEST_ANSWERS,
    streaming.stream_forecast_upsert: streaming_sql.LATEST_FORECASTS,
    streaming.stream_staged_append: streaming_sql.STAGED_ANSWERS,
    streaming.stream_session_join: streaming_sql.MATCHED_SESSIONS,
    streaming.stream_daily_nps: streaming_sql.DAILY_NPS,
    streaming.stream_hourly_sessions: streaming_sql.HOURLY_SESSIONS,
    streaming.stream_monthly_active_users: streaming_sql.MONTHLY_ACTIVE_USERS,
    streaming.stream_first_last_channel: streaming_sql.FIRST_LAST_VISITS,
    streaming.stream_channel_revenue: streaming_sql.CHANNEL_REVENUE,
}
QUERIES_REJECTING_EMPTY_INPUT = {
    plans.monthly_kpi_summary,
    plans.session_fact_build,
    plans.publish_summary,
    plans.job_channel_summary,
    plans.job_nps_summary,
    plans.job_forecast_refresh,
    plans.job_nps_daily_run,
}

each_query = pytest.mark.parametrize(
    "query", EXPECTED, ids=lambda query: query.__name__
)


@each_query
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, EXPECTED[query])


@pytest.mark.parametrize(
    "query",
    [
        plans.monthly_channel_revenue,
        plans.job_csv_refresh,
        plans.job_forecast_upsert,
        plans.job_replica_repair,
        warehouse.bulk_append,
        analytics.user_session_sequence,
        analytics.channel_transitions,
        analytics.monthly_user_growth,
        quality.check_daily_volume,
        sources.csv_export,
        streaming.stream_session_join,
    ],
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql_on_edge_case_tables(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), odd_dir, EXPECTED[query])


@each_query
def test_query_on_empty_tables(spark, empty_dir, query):
    if query in QUERIES_REJECTING_EMPTY_INPUT:
        with pytest.raises(LoadError):
            query(spark, empty_dir)
    else:
        assert_matches_sql(query(spark, empty_dir), empty_dir, EXPECTED[query])
