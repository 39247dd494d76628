"""DuckDB reference queries for the expected table contents once each stream is fully processed."""

from tallyloft.analytics import expected as analytics
from tallyloft.analytics.expected import VISITS_JOIN, FULL_USER_WINDOW
from tallyloft.plans.expected import FORECAST_COLUMNS
from tallyloft.sources.expected import RESPONSE_CTES, STAGED_ANSWER_CTES

LATEST_ANSWERS = """
SELECT * FROM (FROM nps_replica UNION ALL FROM nps)
QUALIFY 1 = row_number() OVER (
    PARTITION BY id ORDER BY created_at DESC NULLS LAST, score DESC NULLS LAST
)
"""

LATEST_FORECASTS = f"""
WITH {RESPONSE_CTES}
SELECT * FROM (
    SELECT {FORECAST_COLUMNS} FROM weather_forecast
    UNION ALL
    SELECT {FORECAST_COLUMNS} FROM forecasts
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY location_id, forecast_date
    ORDER BY created_date DESC NULLS LAST,
             day_temp DESC NULLS LAST, min_temp DESC NULLS LAST, max_temp DESC NULLS LAST
)
"""

STAGED_ANSWERS = f"WITH {STAGED_ANSWER_CTES} SELECT * FROM staged"

MATCHED_SESSIONS = f"SELECT sessionid, userid, channel, ts FROM {VISITS_JOIN}"

DAILY_NPS = analytics.DAILY_NPS

HOURLY_SESSIONS = """
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS session_count
FROM (SELECT DISTINCT * FROM session_timestamp WHERE sessionid IS NOT NULL AND ts IS NOT NULL)
GROUP BY ALL
"""

MONTHLY_ACTIVE_USERS = f"""
SELECT strftime(ts, '%Y-%m') AS month, count(DISTINCT userid) AS active_users
FROM {VISITS_JOIN} WHERE userid IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""

FIRST_LAST_VISITS = f"""
SELECT DISTINCT userid,
       first_value(ts) OVER visits AS first_ts, first_value(channel) OVER visits AS first_channel,
       last_value(ts) OVER visits AS last_ts, last_value(channel) OVER visits AS last_channel
FROM {VISITS_JOIN} WHERE userid IS NOT NULL AND ts IS NOT NULL
WINDOW visits AS {FULL_USER_WINDOW}
"""

CHANNEL_REVENUE = f"""
SELECT strftime(ts, '%Y-%m') AS year_month, channel, count(*) AS transactions,
       CAST(sum(amount) AS BIGINT) AS gross_revenue,
       CAST(sum(amount) FILTER (NOT refunded) AS BIGINT) AS net_revenue
FROM {VISITS_JOIN} JOIN session_transaction USING (sessionid) GROUP BY ALL
"""
