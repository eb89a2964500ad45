SELECT input_orders, rejected_orders, valid_orders, input_items, rejected_items, valid_items
FROM ${all_figures}
