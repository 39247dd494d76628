"""Reference DuckDB SQL that defines the expected results of this package's queries."""

from tallyloft.sources.expected import STAGED_ANSWER_CTES

# The NPS replica table after upserting a table or CTE named ``incoming``.
REPLICA_WITH_INCOMING = """
SELECT id, created_at, score
FROM (
    SELECT id, created_at, score, false AS is_incoming FROM nps_replica
    UNION ALL
    SELECT id, created_at, score, true FROM incoming
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY id ORDER BY created_at DESC NULLS LAST, is_incoming DESC, score DESC NULLS LAST
)
"""

REPLACED_ANSWERS = f"WITH {STAGED_ANSWER_CTES} SELECT id, created_at, score FROM staged"

APPENDED_ANSWERS = (
    f"{REPLACED_ANSWERS} UNION ALL SELECT id, created_at, score FROM nps_replica"
)

UPSERTED_ANSWERS = (
    f"WITH {STAGED_ANSWER_CTES}, incoming AS (FROM staged) {REPLICA_WITH_INCOMING}"
)

REGISTERED_CHANNELS = """
WITH fitting AS (
    SELECT channel, description FROM channel_catalog
    WHERE coalesce(length(channel), 0) <= 32 AND coalesce(length(description), 0) <= 64
)
SELECT channel, description FROM fitting
UNION ALL
SELECT channel, 'test' FROM (
    SELECT channel FROM user_session_channel WHERE length(channel) <= 32
    EXCEPT SELECT channel FROM fitting
)
"""

GENDERS_WITHOUT_NAMES = "SELECT gender FROM name_gender"

CHANNEL_AUDIENCES = """
SELECT channel, count(DISTINCT userid) AS users, count(DISTINCT sessionid) AS sessions
FROM user_session_channel GROUP BY ALL
"""

ANSWERS_PER_HOUR = """
SELECT CAST(created_at AS DATE) AS ymd, CAST(hour(created_at) AS INTEGER) AS hour,
       'today''s run; --' AS label, count(*) AS row_count
FROM nps WHERE ymd = DATE '2024-01-15' GROUP BY ALL
"""
