"""Reference DuckDB SQL defining the expected results of this package's queries."""

ALL_ANSWER_VERSIONS = "SELECT * FROM nps UNION SELECT * FROM nps_replica"

AMOUNT_ARITHMETIC = """
SELECT sessionid, amount,
       CAST(trunc(100 / nullif(amount, 0)) AS BIGINT) AS per_hundred,
       coalesce(amount, 1) AS amount_or_one,
       100 - amount AS change_from_hundred
FROM session_transaction
"""
