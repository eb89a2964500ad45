SELECT
    record_id,
    file_name,
    malformed,
    ${landed_cell: 'order_id'} AS order_id,
    ${landed_cell: 'customer_id'} AS customer_id,
    ${landed_cell: 'order_date'} AS order_date,
    ${landed_cell: 'status'} AS status,
    ${landed_cell: 'item_id'} AS item_id,
    ${landed_cell: 'product_id'} AS product_id,
    ${landed_cell: 'quantity'} AS quantity,
    ${landed_cell: 'unit_price'} AS unit_price,
    ${landed_cell: 'ingested_at'} AS ingested_at,
    if(malformed, NULL, [
        struct_pack(name := header[place], value := cells[place])
        FOR place IN range(1, len(header) + 1)
        IF list_position(header, header[place]) = place AND header[place] NOT IN (
            'order_id', 'customer_id', 'order_date', 'status', 'item_id', 'product_id',
            'quantity', 'unit_price', 'ingested_at'
        )
    ]) AS extras
FROM ${landed_cells}
