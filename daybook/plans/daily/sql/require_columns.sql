SELECT
    file_id,
    file_name,
    column_name,
    position IS NOT NULL AS present,
    coalesce(filled_count, 0) AS filled_count
FROM (SELECT file_id, file_name, unnest(required) AS column_name FROM ${landed_headers})
LEFT JOIN ${normalize_headers} USING (file_id, file_name, column_name)
