SELECT item_id, order_id, quantity, unit_price, ${value_reason} AS rejection_reason
FROM ${clean_items}
