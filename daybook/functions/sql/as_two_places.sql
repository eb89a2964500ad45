try_cast(${number_text: $value} AS DECIMAL(10, 2))
