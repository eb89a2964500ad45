SELECT count(${order_reason}) AS orders_null_violations FROM ${stg_orders}
