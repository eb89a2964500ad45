try_cast(left(${iso_text: $value}, 10) AS DATE)
