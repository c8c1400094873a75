-- The data lines of sound files, with each field also read as an integer.
SELECT lines.*, len(names) AS header_fields,
    [CASE WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN try_cast(field AS INT) END
        FOR field IN fields] AS integers
FROM $csv_lines AS lines JOIN $csv_headers USING (input_name, source_file)
WHERE is_data AND status = 'ok'
