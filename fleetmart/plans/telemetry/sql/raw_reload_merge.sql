-- The raw table after the staged reload, with what the merge did to each row.
-- uses: staged_csv_pack
WITH matched AS (
    SELECT source_archive, source_file, source_row, stored, staged,
           CASE WHEN stored.source_sha256 IS NULL THEN 'INSERTED'
                WHEN staged.source_sha256 IS NULL THEN 'NOT_STAGED'
                WHEN stored.source_sha256 = staged.source_sha256 THEN 'UNCHANGED'
                ELSE 'UPDATED' END AS action,
           action IN ('INSERTED', 'UPDATED') AS written
    FROM smart_raw AS stored
    FULL JOIN (SELECT DISTINCT * FROM staged_csv_pack) AS staged USING (source_archive, source_file, source_row)
)
SELECT source_archive, source_file, source_row,
       if(written, staged.source_date, stored.source_date) AS source_date,
       if(written, staged.source_sha256, stored.source_sha256) AS source_sha256,
       if(written, staged.raw_record, stored.raw_record) AS raw_record,
       if(written, TIMESTAMPTZ '2020-03-01 00:00:00+00', stored.ingested_at) AS ingested_at,
       action
FROM matched
