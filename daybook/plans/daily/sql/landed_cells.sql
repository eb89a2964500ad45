WITH split AS (
    SELECT *, ${csv_fields: record_text} AS fields
    FROM landed_records
    JOIN ${landed_headers} USING (file_id)
    WHERE NOT regexp_full_match(record_text, '[ \t]*')
)
SELECT
    *,
    fields IS NULL OR len(fields) > len(header) AS malformed,
    if(malformed, NULL, [nullif(${null_if_token: cell}, '') FOR cell IN fields]) AS cells
FROM split
