"""DuckDB reference queries for the expected results that can be expressed in plain SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

_WITHOUT_REPEATS = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           len(words) AS total
    FROM (SELECT doc_id, {_WORDS} AS words FROM documents)
),
windows AS (
    SELECT *, if(place + {{further}} <= total, md5_number(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {{further}} FOLLOWING
    )), NULL) AS content
    FROM words
),
repeats AS (
    SELECT *, content IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY content) AS is_repeat
    FROM windows
),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN {{further}} PRECEDING AND CURRENT ROW
    ) AS gone
    FROM repeats
),
spans AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256,
       count(*) FILTER (opens) AS n_spans
FROM (SELECT doc_id FROM documents) LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
"""

WITHOUT_REPEATED_WINDOWS = _WITHOUT_REPEATS.format(further=13 - 1)

WITHOUT_REPEATED_PASSAGES = _WITHOUT_REPEATS.format(further=50 - 1)

ARCHIVED_PAGES = """
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY html) AS first_id
    FROM pages
)
"""

# Covers only the mix's sizes and targets, as the sampled documents depend on the random draw.
MIX_TARGETS = f"""
WITH RECURSIVE sizes AS (SELECT doc_id, source, len({_WORDS}) AS size FROM documents),
sources AS (
    SELECT source, CAST(sum(size) AS BIGINT) AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes GROUP BY source
),
levels(step, level) AS (
    SELECT 0, CAST(0 AS DOUBLE)
    UNION ALL
    SELECT step + 1, (
        SELECT sum(if(weight * level > 3 * source_size, -2, 1) * source_size)
               / sum(if(weight * level > 3 * source_size, 0, weight))
        FROM sources
    )
    FROM levels WHERE step <= (SELECT count(*) FROM sources)
)
SELECT doc_id, size, source_size,
       least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
"""
