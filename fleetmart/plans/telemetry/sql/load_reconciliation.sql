-- The (record key, hash) pairs that only the staged load or only the raw table has.
-- uses: staged_csv_pack
WITH expected AS (SELECT source_archive, source_file, source_row, source_sha256 FROM staged_csv_pack),
actual AS (
    SELECT source_archive, source_file, source_row, source_sha256
    FROM smart_raw SEMI JOIN smart_staged USING (source_archive, source_file)
),
differences AS (
    SELECT 'MISSING_FROM_MERGE' AS reconciliation_error, * FROM (FROM expected EXCEPT FROM actual)
    UNION ALL
    SELECT 'UNEXPECTED_IN_MERGE', * FROM (FROM actual EXCEPT FROM expected)
)
SELECT *, count(*) OVER (PARTITION BY source_archive, source_file, source_row) = 2 AS key_on_both_sides
FROM differences
