WITH texts AS (
    SELECT 'document' AS side, row_number() OVER () AS row_no, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', row_number() OVER (), item_id, text FROM benchmark
), terms AS (
    SELECT side, row_no, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT row_no, id AS doc_id, term, count(*) AS tf,
        sum(count(*)) OVER (PARTITION BY row_no) AS n, count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE side = 'document' GROUP BY row_no, id, term
), corpus AS (
    SELECT count(DISTINCT row_no) AS n_documents, sum(tf) AS n_terms FROM postings
), scores AS (
    SELECT item.row_no AS query, item.id AS item_id, doc_id, sum(
        floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * n_documents // n_terms)))
    )::BIGINT AS score
    FROM (SELECT DISTINCT * FROM terms WHERE side = 'item') item JOIN postings USING (term), corpus
    GROUP BY item.row_no, item.id, postings.row_no, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
