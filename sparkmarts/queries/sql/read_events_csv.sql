SELECT fields[1] AS uid, fields[2] AS tag, source_file
FROM $accepted_csv_lines
WHERE input_name = 'events'
