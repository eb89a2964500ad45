SELECT count(*) AS orphan_items FROM ${stg_order_items} ANTI JOIN ${stg_orders} USING (order_id)
