FROM ${stg_orders} WHERE ${order_reason} IS NULL
