SELECT * REPLACE (${cents: total_revenue} AS total_revenue) FROM ${daily_totals} ORDER BY order_date
