FROM ${filter_valid_items} SEMI JOIN ${filter_valid_orders} USING (order_id)
