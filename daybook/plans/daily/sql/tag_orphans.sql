SELECT run_date, item_id, order_id, rejection_reason
FROM ${all_items}
WHERE rejection_reason = 'orphan_item'
