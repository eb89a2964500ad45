CASE
    WHEN order_id IS NULL THEN 'null_order_id'
    WHEN customer_id IS NULL THEN 'null_customer_id'
    WHEN order_date IS NULL THEN 'null_order_date'
    WHEN status IS NULL THEN 'null_status'
END
