"""Brute-force DuckDB implementations of the corpus queries that can be expressed in SQL."""

LINE_DEDUP = """
WITH split AS (SELECT doc_id, coalesce(string_split(text, chr(10)), []) AS lines FROM documents),
places AS (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM split),
windows AS (
    SELECT doc_id, place, list(line) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING
    ) AS content
    FROM places
),
repeats AS (
    SELECT doc_id, place FROM windows
    WHERE len(content) = 3 AND regexp_matches(array_to_string(content, ''), '[^[:space:]]')
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 3)) AS place FROM repeats),
runs AS (
    SELECT doc_id, {'start': min(place), 'end': max(place) + 1} AS span, count(*) AS n
    FROM (SELECT *, place - rank() OVER (PARTITION BY doc_id ORDER BY place) AS run FROM removed)
    GROUP BY doc_id, run
),
lost AS (SELECT doc_id, sum(n)::BIGINT AS n, list_sort(list(span)) AS spans FROM runs GROUP BY 1),
kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY place) AS text
    FROM places ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(lines) AS n_lines, coalesce(n, 0) AS n_removed,
       coalesce(spans, []) AS removed_spans,
       if(len(lines) > 0, coalesce(text, ''), NULL) AS kept_text
FROM split LEFT JOIN lost USING (doc_id) LEFT JOIN kept USING (doc_id)
"""

SUBSTRING_DEDUP = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS content
    FROM places
),
repeats AS (
    SELECT doc_id, place FROM windows WHERE len(content) = 13
    QUALIFY min(doc_id) OVER (PARTITION BY content) < doc_id
),
removed AS (SELECT doc_id, unnest(range(place, place + 13)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM places ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""
