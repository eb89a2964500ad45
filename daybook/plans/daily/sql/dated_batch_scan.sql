WITH files AS (FROM ${check_landed_files} WHERE kind IS NOT NULL),
expected AS (
    SELECT
        run_date,
        place,
        record_count,
        kind || '_' || run_date || '.csv' AS name,
        CASE
            WHEN file_id IS NULL THEN 'missing_file'
            WHEN len(missing_columns) > 0 THEN 'missing_columns'
            WHEN malformed_count > 0 THEN 'malformed_record'
        END AS fault
    FROM (
        SELECT DISTINCT run_date, unnest(['orders', 'order_items']) AS kind, unnest([1, 2]) AS place
        FROM files
    )
    LEFT JOIN files USING (run_date, kind)
)
SELECT
    run_date,
    coalesce(min_by(fault, place) FILTER (fault IS NOT NULL), 'ready') AS state,
    min_by(name, place) FILTER (fault IS NOT NULL) AS failed_file,
    max(record_count) FILTER (place = 1) AS order_records,
    max(record_count) FILTER (place = 2) AS item_records
FROM expected
GROUP BY run_date
