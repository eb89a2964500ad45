CASE WHEN $value NOT LIKE '0000%' AND regexp_full_match(
    $value,
    '\d\d\d\d-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d\d?\d?\d?\d?\d?)?'
        || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?'
) THEN $value END
