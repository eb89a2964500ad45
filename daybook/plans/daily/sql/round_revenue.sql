SELECT
    order_date,
    days.total_revenue AS exact_revenue,
    ${double: ${cents: days.total_revenue}} AS total_revenue
FROM ${daily_totals} days
