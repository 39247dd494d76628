"""DuckDB SQL that defines the expected results of this package's queries."""

from tallyloft.sources.expected import NAME_LINE_CTES, RESPONSE_CTES

DUPLICATE_ROWS = "UNION ALL".join(
    f"""
    SELECT '{table}' AS table_name,
           (SELECT count(*) FROM {table}) AS total_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
           (SELECT count(*) FROM (FROM {table} EXCEPT ALL SELECT DISTINCT * FROM {table}))
               AS surplus_rows,
           NOT EXISTS (FROM {table} EXCEPT ALL SELECT DISTINCT * FROM {table}) AS passed
    """
    for table in (
        "user_session_channel",
        "session_timestamp",
        "session_transaction",
        "channel_catalog",
        "nps_replica",
        "name_gender",
    )
)

KEY_UNIQUENESS = "UNION ALL".join(
    f"""(
    SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS top_key, copies AS top_count,
           count(*) FILTER (copies > 1) OVER () AS repeated_keys, copies = 1 AS passed
    FROM (SELECT {key}, count(*) AS copies FROM {table} GROUP BY ALL)
    ORDER BY copies DESC, {key} NULLS LAST LIMIT 1
    )"""
    for table, key in (
        ("user_session_channel", "sessionid"),
        ("session_timestamp", "sessionid"),
        ("channel_catalog", "channel"),
        ("nps_replica", "id"),
    )
)

FRESHNESS = "UNION ALL".join(
    f"""
    SELECT '{table}' AS table_name, max({column}) AS newest, min({column}) AS oldest,
           count(*) - count({column}) AS null_rows
    FROM {table}
    """
    for table, column in (
        ("session_timestamp", "ts"),
        ("nps", "created_at"),
        ("nps_replica", "created_at"),
        ("weather_forecast", "created_date"),
    )
)

TEXT_LENGTHS = "UNION ALL".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {limit} AS max_length,
           CAST(max(length({column})) AS INTEGER) AS longest,
           count(*) FILTER (length({column}) > {limit}) AS too_long_rows,
           too_long_rows = 0 AS passed
    FROM {table}
    """
    for table, column, limit in (
        ("user_session_channel", "channel", 32),
        ("channel_catalog", "channel", 32),
        ("channel_catalog", "description", 64),
        ("name_gender", "name", 32),
        ("name_gender", "gender", 8),
    )
)

COLUMN_COUNTS = "UNION ALL".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
           count({column}) AS non_null, count(DISTINCT {column}) AS distinct_values
    FROM {table}
    """
    for table, columns in (
        ("user_session_channel", ("userid", "sessionid", "channel")),
        ("session_timestamp", ("sessionid", "ts")),
        ("session_transaction", ("sessionid", "amount", "refunded")),
    )
    for column in columns
)

DAILY_PRESENCE = """
SELECT run_date, count(created_at) AS row_count, row_count > 0 AS passed
FROM (
    SELECT CAST(unnest(generate_series(earliest, latest, INTERVAL 1 DAY)) AS DATE) AS run_date
    FROM (
        SELECT min(CAST(created_at AS DATE)) AS earliest, max(CAST(created_at AS DATE)) AS latest
        FROM nps
    )
) LEFT JOIN nps ON CAST(created_at AS DATE) = run_date
GROUP BY run_date
"""

DAILY_VOLUME = f"""
WITH nps AS (FROM nps_replica),
days AS (
    SELECT CAST(created_at AS DATE) AS run_date, count(*) AS found
    FROM (SELECT DISTINCT * FROM nps) GROUP BY ALL
)
SELECT run_date, row_count, coalesce(found, 0) AS distinct_rows,
       quantile_disc(found, 0.5) OVER (
           PARTITION BY dayofweek(run_date) ORDER BY run_date
           ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING
       ) AS usual_rows,
       row_count > 0 AND 4 * row_count <= 5 * distinct_rows
           AND coalesce(2 * distinct_rows >= usual_rows, true) AS passed
FROM ({DAILY_PRESENCE}) LEFT JOIN days USING (run_date)
"""

UNCATALOGUED_CHANNELS = """
SELECT channel, count(*) AS sessions,
       (SELECT min(listed.channel) FROM channel_catalog listed
        WHERE lower(trim(listed.channel, ' ')) = lower(trim(used.channel, ' '))) AS probably_meant
FROM user_session_channel used ANTI JOIN channel_catalog USING (channel)
WHERE channel IS NOT NULL
GROUP BY channel
"""

SESSION_INTEGRITY = """
SELECT channels IS NOT NULL AS has_channel, times IS NOT NULL AS has_timestamp,
       payments IS NOT NULL AS has_transaction, count(*) AS sessions,
       count(*) FILTER (channels > 1 OR times > 1) AS multiplied_sessions
FROM (SELECT sessionid, count(*) AS channels FROM user_session_channel GROUP BY ALL)
FULL JOIN (SELECT sessionid, count(*) AS times FROM session_timestamp GROUP BY ALL)
    USING (sessionid)
FULL JOIN (SELECT sessionid, count(*) AS payments FROM session_transaction GROUP BY ALL)
    USING (sessionid)
WHERE sessionid IS NOT NULL
GROUP BY ALL
"""

REPLICA_DRIFT = """
SELECT CAST(created_at AS DATE) AS ymd,
       count(*) FILTER (kind = 'source') AS source_rows,
       count(*) FILTER (kind = 'replica') AS replica_rows,
       count(*) FILTER (kind = 'missing') AS missing_rows,
       count(*) FILTER (kind = 'extra') AS extra_rows,
       missing_rows = 0 AND extra_rows = 0 AS in_sync
FROM (
    SELECT 'source' AS kind, * FROM nps
    UNION ALL SELECT 'replica', * FROM nps_replica
    UNION ALL SELECT 'missing', * FROM (FROM nps EXCEPT ALL FROM nps_replica)
    UNION ALL SELECT 'extra', * FROM (FROM nps_replica EXCEPT ALL FROM nps)
)
GROUP BY ymd
"""

INVALID_LINES = f"""
WITH {NAME_LINE_CTES}
SELECT file_id, line_no, line, problem FROM checked_lines
WHERE problem IS NOT NULL AND NOT is_header
"""

RESPONSE_VERDICTS = f"""
WITH {RESPONSE_CTES}
SELECT response_id, location_id, verdict,
       CAST(if(verdict = 'ok', days, 0) AS INTEGER) AS forecast_days
FROM verdicts
"""
