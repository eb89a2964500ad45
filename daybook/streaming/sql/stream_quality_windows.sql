WITH items AS (
    SELECT
        time_bucket(INTERVAL 3 HOUR, ingested_at) - to_hours(unnest([0, 3])) AS window_start,
        ${value_reason} AS reason,
        ${amount} AS amount
    FROM ${clean_items}
    WHERE ingested_at IS NOT NULL
)
SELECT
    window_start,
    window_start + INTERVAL 6 HOUR AS window_end,
    count(*) AS item_count,
    count(*) FILTER (reason = 'null_quantity') AS null_quantity,
    count(*) FILTER (reason = 'invalid_unit_price') AS invalid_unit_price,
    count(reason) / count(*) AS reject_rate,
    ${double: coalesce(sum(amount) FILTER (reason IS NULL), 0)} AS accepted_amount
FROM items
GROUP BY window_start
