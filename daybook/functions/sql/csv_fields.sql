CASE WHEN regexp_full_match($value || ',', '(("([^"]|"")*"|[^",][^,]*|),)+') THEN [
    if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
    FOR field IN regexp_extract_all($value || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
] END
