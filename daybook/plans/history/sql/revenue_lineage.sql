SELECT
    order_date,
    order_run_date,
    run_date AS item_run_date,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    ${double: sum(amount)} AS amount
FROM ${earning_items}
GROUP BY ALL
