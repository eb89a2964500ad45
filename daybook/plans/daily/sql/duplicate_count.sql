SELECT duplicate_orders, duplicate_items FROM ${all_figures}
