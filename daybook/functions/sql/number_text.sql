CASE WHEN regexp_full_match($value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN
    CASE WHEN abs(try_cast($value AS DOUBLE)) < 1e-7 THEN '0' ELSE $value END
END
