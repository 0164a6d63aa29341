SELECT doc_id,
       first_value(doc_id) OVER by_length AS keep_id,
       count(*) OVER (PARTITION BY solid) AS group_size,
       row_number() OVER by_length = 1 AS kept,
       sha256(solid) AS text_sha256
FROM (
    SELECT doc_id,
           length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS solid
    FROM documents
)
WINDOW by_length AS (PARTITION BY solid ORDER BY n_chars DESC, doc_id NULLS LAST)
