SELECT daily_revenue_rows, total_revenue, total_orders_count FROM ${all_figures}
