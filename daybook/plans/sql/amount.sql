quantity::DECIMAL(19, 6) * unit_price::DECIMAL(19, 6)
