"""DuckDB SQL that defines the expected results of this package's queries."""

from tallyloft.analytics.expected import (
    DAILY_NPS_COLUMNS,
    ROUNDED_NPS,
    TOUCH_COLUMNS,
    VISITS_JOIN,
)
from tallyloft.sources.expected import NAME_LINE_CTES, RESPONSE_CTES
from tallyloft.warehouse.expected import REPLICA_WITH_INCOMING

FORECAST_COLUMNS = (
    "location_id, forecast_date, day_temp, min_temp, max_temp, created_date"
)
ON_RUN_DATE = "CAST(created_at AS DATE) = DATE '2024-01-15'"

MONTHLY_CHANNEL_REVENUE = f"""
SELECT strftime(ts, '%Y-%m') AS year_month, channel,
       count(DISTINCT userid) AS unique_users,
       count(DISTINCT userid) FILTER (amount > 0) AS paid_users,
       ((paid_users * 20000 + unique_users) // nullif(2 * unique_users, 0)) / 100
           AS conversion_rate,
       CAST(sum(amount) AS BIGINT) AS gross_revenue,
       CAST(sum(amount) FILTER (NOT refunded) AS BIGINT) AS net_revenue
FROM {VISITS_JOIN} LEFT JOIN session_transaction USING (sessionid)
GROUP BY year_month, channel
ORDER BY year_month NULLS LAST, channel NULLS LAST
"""

MONTHLY_ACTIVE_USERS = f"""
SELECT strftime(ts, '%Y-%m') AS month, count(DISTINCT userid) AS active_users
FROM {VISITS_JOIN} GROUP BY ALL ORDER BY month DESC NULLS LAST
"""

CHANNEL_SUMMARY = f"""
SELECT DISTINCT userid, {TOUCH_COLUMNS}
FROM user_session_channel LEFT JOIN session_timestamp USING (sessionid)
"""

SESSION_FACTS = """
SELECT sessionid, userid, channel, ts, coalesce(transactions, 0) AS transactions,
       gross_revenue, net_revenue
FROM (
    SELECT * FROM user_session_channel WHERE sessionid IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY sessionid ORDER BY userid NULLS LAST, channel NULLS LAST
    )
)
LEFT JOIN (SELECT sessionid, max(ts) AS ts FROM session_timestamp GROUP BY ALL) USING (sessionid)
LEFT JOIN (
    SELECT sessionid, count(*) AS transactions, CAST(sum(amount) AS BIGINT) AS gross_revenue,
           CAST(sum(amount) FILTER (NOT refunded) AS BIGINT) AS net_revenue
    FROM session_transaction GROUP BY ALL
) USING (sessionid)
"""

MONTHLY_KPIS = f"""
WITH usage AS (
    SELECT strftime(ts, '%Y-%m') AS month, count(DISTINCT userid) AS active_users,
           CAST(sum(amount) FILTER (NOT refunded) AS BIGINT) AS net_revenue
    FROM {VISITS_JOIN} LEFT JOIN session_transaction USING (sessionid)
    WHERE ts IS NOT NULL GROUP BY ALL
),
feedback AS (
    SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS total,
           count(*) FILTER (score >= 9) AS promoter, count(*) FILTER (score <= 6) AS detractor
    FROM (
        SELECT * FROM nps WHERE id IS NOT NULL AND created_at IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY id ORDER BY created_at DESC, score DESC NULLS LAST
        )
    )
    GROUP BY ALL
)
SELECT month, coalesce(active_users, 0) AS active_users, net_revenue,
       coalesce(total, 0) AS answers, {ROUNDED_NPS} AS nps
FROM usage FULL JOIN feedback USING (month)
"""

DAILY_SESSIONS = """
SELECT CAST(ts AS DATE) AS ymd, count(*) AS session_count
FROM session_timestamp WHERE ts IS NOT NULL GROUP BY ALL
"""

RUN_DATE_NPS = f"SELECT {DAILY_NPS_COLUMNS} FROM nps WHERE {ON_RUN_DATE} GROUP BY ymd"

REFRESHED_NPS_HISTORY = f"""
WITH refreshed AS (
    SELECT {DAILY_NPS_COLUMNS} FROM nps
    WHERE ymd BETWEEN DATE '2024-01-08' AND DATE '2024-01-21' GROUP BY ymd
)
SELECT * FROM refreshed
UNION ALL
SELECT {DAILY_NPS_COLUMNS} FROM nps_replica
WHERE created_at IS NOT NULL AND CAST(created_at AS DATE) NOT IN (SELECT ymd FROM refreshed)
GROUP BY ymd
"""

NAMES_AFTER_FIRST_LINE = f"""
WITH {NAME_LINE_CTES}
SELECT name, gender FROM checked_lines WHERE line_no > 1
QUALIFY count(problem) OVER (PARTITION BY file_id) = 0
"""

NAMES_AFTER_DETECTED_HEADER = f"""
WITH {NAME_LINE_CTES}
SELECT name, gender FROM checked_lines WHERE NOT is_header
QUALIFY count(problem) OVER (PARTITION BY file_id) = 0
"""

TRIMMED_NAMES = """
SELECT trim(name, ' ') AS name, trim(gender, ' ') AS gender
FROM name_gender WHERE trim(name, ' ') <> ''
"""

REFRESHED_FORECASTS = f"""
WITH {RESPONSE_CTES}
SELECT {FORECAST_COLUMNS} FROM forecasts
WHERE response_id IN (
    SELECT response_id FROM verdicts WHERE verdict IN ('ok', 'empty')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY location_id ORDER BY fetched_at DESC, response_id DESC
    )
)
"""

UPSERTED_FORECASTS = f"""
WITH {RESPONSE_CTES}
SELECT {FORECAST_COLUMNS}
FROM (
    SELECT {FORECAST_COLUMNS}, false AS is_incoming FROM weather_forecast
    UNION ALL
    SELECT {FORECAST_COLUMNS}, true FROM forecasts
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY location_id, forecast_date
    ORDER BY created_date DESC NULLS LAST, is_incoming DESC,
             day_temp DESC NULLS LAST, min_temp DESC NULLS LAST, max_temp DESC NULLS LAST
)
"""

REPLICA_AFTER_SNAPSHOT = "SELECT id, created_at, score FROM nps"

REPLICA_AFTER_RUN_DATE = (
    f"WITH incoming AS (FROM nps WHERE {ON_RUN_DATE}) {REPLICA_WITH_INCOMING}"
)

REPLICA_AFTER_BACKFILL = f"""
WITH incoming AS (
    FROM nps WHERE CAST(created_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
)
{REPLICA_WITH_INCOMING}
"""

REPLICATED_RUN_DATE_NPS = f"""
SELECT {DAILY_NPS_COLUMNS} FROM ({REPLICA_AFTER_RUN_DATE}) WHERE {ON_RUN_DATE} GROUP BY ymd
"""

REPLICA_AFTER_REPAIR = """
WITH differing AS (
    SELECT DISTINCT CAST(created_at AS DATE) AS day
    FROM (
        (FROM nps EXCEPT ALL FROM nps_replica) UNION ALL (FROM nps_replica EXCEPT ALL FROM nps)
    )
    WHERE created_at IS NULL OR created_at < TIMESTAMP '2024-01-15'
)
SELECT *, true AS reloaded
FROM nps SEMI JOIN differing ON CAST(created_at AS DATE) IS NOT DISTINCT FROM day
UNION ALL
SELECT *, false
FROM nps_replica ANTI JOIN differing ON CAST(created_at AS DATE) IS NOT DISTINCT FROM day
"""
