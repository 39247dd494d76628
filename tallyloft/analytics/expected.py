"""Reference DuckDB SQL defining the expected results of this package's queries.

The statements use plain joins and windows, so they are independent of the Spark optimizations.
"""

from tallyloft.sources.expected import RESPONSE_CTES

VISITS_JOIN = "user_session_channel JOIN session_timestamp USING (sessionid)"

FULL_USER_WINDOW = """(
    PARTITION BY userid ORDER BY ts NULLS LAST, sessionid NULLS LAST, channel NULLS LAST
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)"""

TOUCH_COLUMNS = f"""
    first_value(channel) OVER {FULL_USER_WINDOW} AS first_channel,
    last_value(channel) OVER {FULL_USER_WINDOW} AS last_channel
"""

# Use integer arithmetic throughout to avoid DuckDB's floating-point division.
ROUNDED_NPS = """CAST(
    sign(promoter - detractor) * ((abs(promoter - detractor) * 200 + total) // nullif(2 * total, 0))
    AS INTEGER
)"""

DAILY_NPS_COLUMNS = f"""
    CAST(created_at AS DATE) AS ymd,
    count(DISTINCT id) AS total,
    count(DISTINCT id) FILTER (score >= 9) AS promoter,
    count(DISTINCT id) FILTER (score <= 6) AS detractor,
    {ROUNDED_NPS} AS nps
"""

SUPERSEDED_FORECAST_CTES = f"""{RESPONSE_CTES},
superseded AS (
    SELECT days_ahead, day_temp, first_value(day_temp) OVER newest_first AS final_temp
    FROM forecasts
    WINDOW newest_first AS (
        PARTITION BY location_id, forecast_date ORDER BY created_date DESC, day_temp DESC
    )
    QUALIFY created_date < first_value(created_date) OVER newest_first
)"""

FIRST_LAST_CHANNEL = f"SELECT DISTINCT userid, {TOUCH_COLUMNS} FROM {VISITS_JOIN}"

USER_SESSION_TOUCHES = f"SELECT userid, ts, channel, {TOUCH_COLUMNS} FROM {VISITS_JOIN}"

USER_SESSION_SEQUENCE = f"""
SELECT userid, sessionid, ts, channel, seq, total + 1 - seq AS reverse_seq
FROM (
    SELECT *, row_number() OVER {FULL_USER_WINDOW} AS seq, count(*) OVER {FULL_USER_WINDOW} AS total
    FROM {VISITS_JOIN}
)
"""

TOUCH_REVENUE_ATTRIBUTION = f"""
WITH users AS (
    SELECT first_channel, last_channel, coalesce(revenue, 0) AS revenue
    FROM ({FIRST_LAST_CHANNEL}) LEFT JOIN (
        SELECT userid, sum(amount) AS revenue
        FROM (SELECT DISTINCT userid, sessionid FROM user_session_channel)
        JOIN session_transaction USING (sessionid)
        GROUP BY ALL
    ) USING (userid)
    WHERE userid IS NOT NULL
)
SELECT channel,
       count(*) FILTER (is_first) AS first_users,
       CAST(sum(if(is_first, revenue, 0)) AS BIGINT) AS first_revenue,
       count(*) FILTER (NOT is_first) AS last_users,
       CAST(sum(if(is_first, 0, revenue)) AS BIGINT) AS last_revenue
FROM (
    SELECT first_channel AS channel, true AS is_first, revenue FROM users
    UNION ALL
    SELECT last_channel, false, revenue FROM users
)
GROUP BY ALL
"""

ATTRIBUTION_TIES = f"""
SELECT userid, first_ts, last_ts,
       count(*) FILTER (ts = first_ts) AS first_candidates,
       count(*) FILTER (ts = last_ts) AS last_candidates
FROM (
    SELECT *, min(ts) OVER (PARTITION BY userid) AS first_ts,
              max(ts) OVER (PARTITION BY userid) AS last_ts
    FROM (
        SELECT DISTINCT userid, ts, channel FROM {VISITS_JOIN}
        WHERE userid IS NOT NULL AND ts IS NOT NULL
    )
)
GROUP BY ALL
HAVING first_candidates > 1 OR last_candidates > 1
"""

CHANNEL_TRANSITIONS = f"""
SELECT origin, channel, count(*) AS steps, count(*) FILTER (paid) AS paid_steps
FROM (
    SELECT *, lag(if(paid, NULL, channel)) OVER (
        PARTITION BY userid ORDER BY ts, sessionid, channel
    ) AS origin
    FROM (
        SELECT userid, ts, sessionid, channel, coalesce(bool_or(amount > 0), false) AS paid
        FROM {VISITS_JOIN} LEFT JOIN session_transaction USING (sessionid)
        WHERE userid IS NOT NULL AND channel IS NOT NULL AND ts IS NOT NULL
        GROUP BY ALL
    )
)
GROUP BY ALL
"""

TOP_USERS_BY_REVENUE = """
SELECT userid, CAST(sum(amount) AS BIGINT) AS revenue
FROM user_session_channel JOIN session_transaction USING (sessionid)
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, userid NULLS LAST
LIMIT 10
"""

TOP_USERS_PER_CHANNEL_MONTH = f"""
SELECT year_month, channel,
       CAST(row_number() OVER (
           PARTITION BY year_month, channel ORDER BY revenue DESC, userid
       ) AS INTEGER) AS place,
       userid, revenue
FROM (
    SELECT strftime(ts, '%Y-%m') AS year_month, channel, userid,
           CAST(sum(amount) AS BIGINT) AS revenue
    FROM {VISITS_JOIN} JOIN session_transaction USING (sessionid)
    WHERE userid IS NOT NULL AND ts IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
"""

CHANNEL_REFUND_SUMMARY = """
SELECT channel, count(*) AS transactions,
       count(*) FILTER (refunded IS FALSE) AS false_count,
       count(*) FILTER (refunded IS NOT TRUE) AS not_true_count,
       CAST(sum(amount) FILTER (refunded IS FALSE) AS BIGINT) AS false_amount,
       CAST(sum(amount) FILTER (refunded IS NOT TRUE) AS BIGINT) AS not_true_amount
FROM user_session_channel JOIN session_transaction USING (sessionid)
GROUP BY ALL
"""

FIRST_PURCHASE_LAG = f"""
SELECT userid, min(ts) AS first_ts, first_paid_ts,
       CASE WHEN first_paid_ts IS NOT NULL
            THEN count(DISTINCT sessionid) FILTER (ts < first_paid_ts) END AS sessions_before,
       CAST(CAST(first_paid_ts AS DATE) - CAST(min(ts) AS DATE) AS INTEGER) AS days_to_pay
FROM (
    SELECT *, min(ts) FILTER (amount > 0) OVER (PARTITION BY userid) AS first_paid_ts
    FROM {VISITS_JOIN} LEFT JOIN session_transaction USING (sessionid)
    WHERE userid IS NOT NULL AND ts IS NOT NULL
)
GROUP BY userid, first_paid_ts
"""

ROLLING_ACTIVE_USERS = f"""
WITH active AS (
    SELECT DISTINCT userid, CAST(ts AS DATE) AS seen FROM {VISITS_JOIN}
    WHERE userid IS NOT NULL AND ts IS NOT NULL
)
SELECT ymd,
       count(DISTINCT userid) FILTER (seen = ymd) AS users_1d,
       count(DISTINCT userid) FILTER (seen >= ymd - 6) AS users_7d,
       count(DISTINCT userid) AS users_30d
FROM (SELECT DISTINCT seen AS ymd FROM active) JOIN active ON seen BETWEEN ymd - 29 AND ymd
GROUP BY ALL
"""

MONTHLY_USER_GROWTH = f"""
WITH active AS (
    SELECT DISTINCT userid, date_trunc('month', ts) AS start FROM {VISITS_JOIN}
    WHERE userid IS NOT NULL AND ts IS NOT NULL
),
present AS (SELECT *, start = min(start) OVER (PARTITION BY userid) AS is_new FROM active),
awaited AS (SELECT userid, start + INTERVAL 1 MONTH AS start, true AS was_active FROM active)
SELECT strftime(start, '%Y-%m') AS month, count(is_new) AS active_users,
       count(*) FILTER (is_new) AS new_users,
       count(*) FILTER (NOT is_new AND was_active) AS retained_users,
       count(*) FILTER (NOT is_new AND was_active IS NULL) AS returned_users,
       count(*) FILTER (is_new IS NULL) AS lost_users
FROM present FULL JOIN awaited USING (userid, start)
WHERE start <= (SELECT max(start) FROM active)
GROUP BY ALL
"""

COHORT_RETENTION = f"""
SELECT *, active_users / first_value(active_users) OVER (
    PARTITION BY cohort_month, first_channel ORDER BY months_since
) AS retention
FROM (
    SELECT strftime(first_ts, '%Y-%m') AS cohort_month, first_channel,
           CAST(12 * (year(ts) - year(first_ts)) + month(ts) - month(first_ts) AS INTEGER)
               AS months_since,
           count(DISTINCT userid) AS active_users
    FROM (
        SELECT userid, ts, first_value(ts) OVER {FULL_USER_WINDOW} AS first_ts, {TOUCH_COLUMNS}
        FROM {VISITS_JOIN} WHERE userid IS NOT NULL AND ts IS NOT NULL
    )
    GROUP BY ALL
)
"""

MONTHLY_VOLUME_BAND = """
SELECT strftime(ts, '%Y-%m') AS month, count(*) AS session_count,
       CASE WHEN session_count < 10000 THEN '< 10,000'
            WHEN session_count < 15000 THEN '10000 and 15000'
            ELSE '>= 15,000' END AS band
FROM session_timestamp
GROUP BY month
"""

PEAK_HOUR = """
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS session_count
FROM session_timestamp GROUP BY ALL
ORDER BY session_count DESC, hour NULLS LAST LIMIT 1
"""

PEAK_WEEKDAY_HOUR = """
SELECT CAST(dayofweek(ts) AS INTEGER) AS dow, CAST(hour(ts) AS INTEGER) AS hour,
       count(*) AS session_count
FROM session_timestamp GROUP BY ALL
ORDER BY session_count DESC, dow NULLS LAST, hour NULLS LAST LIMIT 1
"""

PAID_CHANNEL_SESSIONS = """
SELECT userid, sessionid, channel FROM user_session_channel
WHERE userid IS NOT NULL AND channel IN ('paid_search', 'video_ads', 'display_ads', '검색광고')
"""

MONTH_CHANNEL_GRID = f"""
WITH months AS (
    SELECT list(DISTINCT strftime(ts, '%Y-%m')) FROM session_timestamp WHERE ts IS NOT NULL
),
grid AS (
    SELECT unnest((FROM months)) AS month, channel
    FROM (SELECT DISTINCT channel FROM channel_catalog WHERE channel IS NOT NULL)
)
SELECT month, channel, count(DISTINCT sessionid) AS sessions
FROM grid
LEFT JOIN (SELECT *, strftime(ts, '%Y-%m') AS month FROM {VISITS_JOIN}) USING (month, channel)
GROUP BY ALL
"""

SHARED_SESSION_PAIRS = """
SELECT one.userid AS user_a, other.userid AS user_b, count(DISTINCT sessionid) AS shared_sessions
FROM user_session_channel one JOIN user_session_channel other USING (sessionid)
WHERE one.userid < other.userid
GROUP BY ALL
"""

DAILY_NPS = (
    f"SELECT {DAILY_NPS_COLUMNS} FROM nps WHERE created_at IS NOT NULL GROUP BY ymd"
)

SCORE_DISTRIBUTION = """
SELECT CAST(score AS INTEGER) AS score,
       CASE WHEN score < 7 THEN 'detractor' WHEN score < 9 THEN 'passive' ELSE 'promoter' END
           AS category,
       count(DISTINCT id) AS answers
FROM range(11) AS scale(score) LEFT JOIN nps USING (score)
GROUP BY ALL
"""

CATEGORY_CHANGES = """
SELECT from_category, to_category, count(*) AS changes
FROM (
    SELECT *, lag(to_category) OVER (PARTITION BY id ORDER BY created_at) AS from_category
    FROM (
        SELECT id, created_at,
               CASE WHEN max(score) < 7 THEN 'detractor' WHEN max(score) < 9 THEN 'passive'
                    ELSE 'promoter' END AS to_category
        FROM nps WHERE id IS NOT NULL AND created_at IS NOT NULL AND score IS NOT NULL
        GROUP BY ALL
    )
)
WHERE from_category IS NOT NULL
GROUP BY ALL
"""

FORECAST_REVISION_BY_LEAD = f"""
WITH {SUPERSEDED_FORECAST_CTES}
SELECT days_ahead, count(*) AS revisions,
       avg(abs(final_temp - day_temp)) AS mean_abs_revision,
       max(abs(final_temp - day_temp)) AS max_abs_revision
FROM superseded GROUP BY ALL
"""
