try_cast(${number_text: $value} AS DECIMAL(18, 6))
