SELECT records.*, kind, run_date, NULL::VARCHAR AS note
FROM ${csv_string_scan} records
JOIN ${landed_headers} USING (file_name)
JOIN ${dated_batch_scan} USING (run_date)
WHERE state = 'ready'
