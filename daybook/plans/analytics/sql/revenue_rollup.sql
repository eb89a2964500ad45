SELECT
    grain,
    CASE WHEN grain <> 'total' THEN date_trunc(grain, order_date)::DATE END AS period_start,
    ${double: ${cents: sum(order_total)}} AS total_revenue,
    count(*) AS orders_count,
    count(DISTINCT customer_id) AS customer_count,
    ${double: sum(order_total)} / count(*) AS average_order_value
FROM (SELECT *, unnest(['day', 'week', 'month', 'total']) AS grain FROM ${order_revenue})
GROUP BY ALL
