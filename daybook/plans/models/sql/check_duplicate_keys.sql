SELECT
    ${spaces_trimmed: order_id} AS order_id,
    count(*) AS cnt,
    count(DISTINCT run_date) AS batch_count
FROM ${drop_blank_keys}
GROUP BY ALL
HAVING cnt > 1
