SELECT line_id, order_id, ${order_reason} AS rejection_reason FROM ${clean_orders}
