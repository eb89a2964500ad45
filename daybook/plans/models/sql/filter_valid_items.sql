FROM ${stg_order_items} WHERE ${value_reason} IS NULL
