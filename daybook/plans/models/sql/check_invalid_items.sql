SELECT count(${value_reason}) AS invalid_items FROM ${stg_order_items}
