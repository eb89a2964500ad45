FROM raw_orders WHERE ${spaces_trimmed: order_id} <> ''
