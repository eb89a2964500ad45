CASE
    WHEN regexp_matches($value, '(Z|[+-]\d\d:\d\d)\z')
        THEN make_timestamp(epoch_us(try_cast(${iso_text: $value} AS TIMESTAMPTZ)))
    ELSE try_cast(${iso_text: $value} AS TIMESTAMP)
END
