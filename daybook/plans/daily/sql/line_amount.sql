SELECT
    item_id,
    order_id,
    quantity,
    unit_price,
    if(${value_reason} IS NULL, ${amount}, NULL) AS amount
FROM ${clean_items}
