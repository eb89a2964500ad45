SELECT * REPLACE (
    ${as_two_places: quantity} AS quantity,
    ${as_two_places: unit_price} AS unit_price,
    ${as_instant: ingested_at} AS ingested_at
)
FROM (SELECT ${spaces_trimmed: COLUMNS(*)} FROM ${project_columns})
