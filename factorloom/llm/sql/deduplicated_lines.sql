WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT row_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM texts
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, key != '' AND count(DISTINCT row_no) OVER (PARTITION BY key) >= 10 AS common FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (common) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT common), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
