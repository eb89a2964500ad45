WITH columns AS (SELECT *, unnest(list_distinct(header)) AS column_name FROM ${landed_headers})
SELECT
    file_id,
    columns.file_name,
    list_position(columns.header, column_name)::BIGINT AS position,
    column_name,
    count(cells[list_position(columns.header, column_name)]) AS filled_count
FROM columns
LEFT JOIN ${landed_cells} USING (file_id)
GROUP BY ALL
