SELECT input_name, source_file, status,
    coalesce(array_to_string(missing, ','), '') AS missing_columns, data_lines
FROM $csv_headers
