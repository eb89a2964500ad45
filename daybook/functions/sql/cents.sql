-- Ties go to the even cent.
CASE WHEN abs($value) % 0.02 = 0.005 THEN trunc($value, 2) ELSE round($value, 2) END
