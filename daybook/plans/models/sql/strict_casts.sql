SELECT * REPLACE (
    ${as_date: order_date} AS order_date,
    lower(status) AS status,
    ${as_instant: ingested_at} AS ingested_at
)
FROM (
    SELECT line_id, ${spaces_trimmed: COLUMNS(* EXCLUDE (line_id, note, run_date))}
    FROM ${drop_blank_keys}
)
