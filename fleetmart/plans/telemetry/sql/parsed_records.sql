-- The typed values of every distinct raw record, before or after the reload.
-- uses: attributes, raw_reload_merge
WITH records AS (
    SELECT raw_record, if(json_valid(raw_record), raw_record, '{}') AS document
    FROM (SELECT raw_record FROM smart_raw UNION SELECT raw_record FROM raw_reload_merge)
),
texts AS (
    SELECT raw_record, from_json(document, '"MAP(VARCHAR, VARCHAR)"') AS fields,
           (SELECT flatten(list(['n_' || attribute_id, 'r_' || attribute_id] ORDER BY position)) FROM attributes)
               AS names
    FROM records
),
numbers AS (
    SELECT *, list_transform(['disk_id'] || names, lambda name:
        if(regexp_full_match(fields[name], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), fields[name], NULL)) AS digits
    FROM texts
)
SELECT raw_record,
       TRY_CAST(TRY_CAST(digits[1] AS DECIMAL(38, 0)) AS BIGINT) AS disk_id,
       if(regexp_full_match(fields['ds'], '\d{8}'), try_strptime(fields['ds'], '%Y%m%d')::DATE, NULL)
           AS observation_date,
       nullif(trim(fields['model'], ' '), '') AS model_code,
       list_transform(digits[2:], lambda text: TRY_CAST(text AS DECIMAL(38, 6))) AS measure_list,
       map(names, measure_list) AS measures
FROM numbers
