SELECT
    file_id,
    files.file_name,
    files.kind,
    files.run_date,
    [name FOR name IN files.required IF NOT list_contains(files.header, name)] AS missing_columns,
    count(record_id) AS record_count,
    count(*) FILTER (malformed) AS malformed_count
FROM ${landed_headers} files
LEFT JOIN ${landed_cells} USING (file_id)
GROUP BY ALL
