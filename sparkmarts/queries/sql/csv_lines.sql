-- The lines of both inputs, each with its fields; an empty field is null.
SELECT *,
    line_no <> 1 AND trim(line_text, E' \t') <> '' AS is_data,
    [nullif(CASE WHEN field LIKE '"%"' THEN field[2:-2] ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)] AS fields
FROM (
    SELECT 'impressions' AS input_name, * FROM impression_lines
    UNION ALL
    SELECT 'events', * FROM event_lines
)
