SELECT input_name, source_file, line_no, line_text, len(fields)::INT AS field_count,
    CASE
        WHEN len(fields) < header_fields THEN 'too_few_fields'
        WHEN len(fields) > header_fields THEN 'too_many_fields'
        WHEN input_name = 'impressions' AND list_count(integers[3:6]) < list_count(fields[3:6])
            THEN 'bad_integer'
    END AS reason
FROM $accepted_csv_lines
WHERE reason IS NOT NULL
