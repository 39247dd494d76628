"""DuckDB reference SQL that defines the expected results of this package's queries.

Constants ending in ``_CTES`` parse the raw formats and are reused by other packages.
"""

RESPONSE_CTES = r"""
replies AS (
    SELECT DISTINCT response_id, location_id, fetched_at,
           http_status = 200 AND body IS NOT NULL AS fetched,
           CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS document
    FROM forecast_responses
),
elements AS (
    SELECT response_id, unnest(daily) AS element, generate_subscripts(daily, 1) - 1 AS days_ahead
    FROM (SELECT response_id, json_extract(document, '$.daily[*]') AS daily FROM replies)
),
checked_elements AS (
    SELECT response_id, days_ahead,
           TRY_CAST(element ->> '$.dt' AS BIGINT) AS dt,
           TRY_CAST(element ->> '$.temp.day' AS DOUBLE) AS day_temp,
           TRY_CAST(element ->> '$.temp.min' AS DOUBLE) AS min_temp,
           TRY_CAST(element ->> '$.temp.max' AS DOUBLE) AS max_temp,
           coalesce(
               json_type(element, '$.dt') IN ('BIGINT', 'UBIGINT') AND dt BETWEEN 0 AND 9999999999
               AND json_type(element, '$.temp.day') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               AND json_type(element, '$.temp.min') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               AND json_type(element, '$.temp.max') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
               false
           ) AS sound
    FROM elements WHERE days_ahead > 0
),
verdicts AS (
    SELECT response_id, location_id, fetched_at, days,
           CASE WHEN fetched IS NOT TRUE THEN 'fetch_failed'
                WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN json_type(document, '$.daily') IS DISTINCT FROM 'ARRAY' THEN 'no_daily'
                WHEN NOT sound THEN 'bad_element'
                WHEN days IS NULL THEN 'empty'
                ELSE 'ok' END AS verdict
    FROM replies LEFT JOIN (
        SELECT response_id, bool_and(sound) AS sound, count(*) AS days
        FROM checked_elements GROUP BY ALL
    ) USING (response_id)
),
forecasts AS (
    SELECT response_id, CAST(days_ahead AS INTEGER) AS days_ahead, location_id, dt,
           CAST(make_timestamp(dt * 1000000) AS DATE) AS forecast_date,
           day_temp, min_temp, max_temp, fetched_at AS created_date
    FROM verdicts JOIN checked_elements USING (response_id)
    WHERE verdict = 'ok'
)"""

STAGED_ANSWER_CTES = r"""
staged_lines AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT file_id, regexp_split_to_array(body, '\r?\n') AS lines FROM nps_staged_files)
),
staged_fields AS (
    SELECT file_id, CAST(line_no AS INTEGER) AS line_no,
           [regexp_replace(part, '^"(.*)"$', '\1') FOR part IN string_split(line, ',')] AS parts
    FROM staged_lines WHERE line <> ''
),
staged_values AS (
    SELECT file_id, line_no,
           TRY_CAST(parts[1] AS BIGINT) AS id,
           TRY_CAST(parts[2] AS TIMESTAMP) AS created_at,
           TRY_CAST(parts[3] AS INTEGER) AS score,
           len(parts) = 3
           AND (parts[1] = '' OR id IS NOT NULL AND regexp_full_match(parts[1], '[+-]?\d+'))
           AND (parts[2] = '' OR created_at IS NOT NULL AND regexp_full_match(
               parts[2], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'))
           AND (parts[3] = '' OR score IS NOT NULL AND regexp_full_match(parts[3], '[+-]?\d+'))
           AS good
    FROM staged_fields
),
staged AS (
    SELECT file_id, line_no, id, created_at, score FROM staged_values
    QUALIFY bool_and(good) OVER (PARTITION BY file_id)
)"""

NAME_LINE_CTES = r"""
name_lines AS (
    SELECT file_id, unnest(lines) AS line, CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no
    FROM (
        SELECT file_id, regexp_split_to_array(body, '\r?\n') AS lines
        FROM name_gender_files WHERE http_status = 200
    )
),
checked_lines AS (
    SELECT file_id, line_no, line,
           split_part(line, ',', 1) AS name, split_part(line, ',', 2) AS gender,
           line_no = 1 AND lower(line) = 'name,gender' AS is_header,
           CASE WHEN len(string_split(line, ',')) <> 2 THEN 'field_count'
                WHEN length(name) > 32 THEN 'name_too_long'
                WHEN length(gender) > 8 THEN 'gender_too_long' END AS problem
    FROM name_lines WHERE line <> ''
)"""

FORECASTS_IN_SEOUL = f"""
WITH {RESPONSE_CTES}
SELECT response_id, days_ahead, location_id,
       CAST(make_timestamp((dt + 9 * 3600) * 1000000) AS DATE) AS forecast_date,
       day_temp, min_temp, max_temp
FROM forecasts
"""

EXPORTED_SESSIONS = "SELECT userid, sessionid, channel FROM user_session_channel"
