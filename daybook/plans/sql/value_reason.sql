CASE
    WHEN quantity IS NULL THEN 'null_quantity'
    WHEN unit_price IS NULL OR unit_price <= 0 THEN 'invalid_unit_price'
END
