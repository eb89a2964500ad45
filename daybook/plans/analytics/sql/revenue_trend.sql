WITH days AS MATERIALIZED ${sort_by_date},
series AS (
    SELECT
        order_date,
        coalesce(total_revenue, 0) AS revenue,
        coalesce(orders_count, 0) AS orders_count
    FROM (
        SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
            AS order_date
        FROM days
    )
    LEFT JOIN days USING (order_date)
)
SELECT
    order_date,
    ${double: revenue} AS total_revenue,
    orders_count,
    if(count(*) OVER week = 7, ${double: sum(revenue) OVER week} / 7, NULL) AS trailing_7_day_mean,
    ${double: sum(revenue) OVER month} AS month_to_date,
    total_revenue / nullif(greatest(${double: lag(revenue, 7) OVER week}, 0), 0) AS week_on_week
FROM series
WINDOW
    week AS (ORDER BY order_date ROWS 6 PRECEDING),
    month AS (PARTITION BY date_trunc('month', order_date) ORDER BY order_date)
