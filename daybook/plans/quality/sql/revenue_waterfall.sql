WITH items AS (
    SELECT
        date_trunc('month', run_date)::DATE AS run_month,
        coalesce(rejection_reason, if(status = 'completed', 'recognized', 'not_completed'))
            AS bucket,
        if(rejection_reason IS NULL, status, NULL) AS order_status,
        if(${value_reason} IS NULL, amount, NULL) AS amount
    FROM ${all_items}
)
SELECT
    run_month,
    bucket,
    order_status,
    count(*) AS item_count,
    count(*) / sum(count(*)) OVER (PARTITION BY run_month) AS item_share,
    ${double: sum(amount)} AS amount
FROM items
GROUP BY run_month, bucket, order_status
