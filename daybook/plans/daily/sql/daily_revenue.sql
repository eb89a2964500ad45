SELECT * REPLACE (${double: total_revenue} AS total_revenue)
FROM ${sort_by_date}
ORDER BY order_date
