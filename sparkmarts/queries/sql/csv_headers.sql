-- Each file with the names in its header, the names it needs, and its status.
SELECT *,
    [name FOR name IN required IF NOT list_contains(names, name)] AS missing,
    CASE
        WHEN len(missing) > 0 THEN 'missing_columns'
        WHEN names[1:len(required)] <> required THEN 'wrong_order'
        ELSE 'ok'
    END AS status
FROM (
    SELECT input_name, source_file, count(*) FILTER (is_data) AS data_lines,
        [lower(trim(replace(name, '"', ''), ' '))
            FOR name IN split(coalesce(max(line_text) FILTER (line_no = 1), ''), ',')] AS names,
        CASE input_name
            WHEN 'events' THEN ['uid', 'tag']
            ELSE ['reg_time', 'uid', 'fc_imp_chk', 'fc_time_chk', 'utmtr', 'mm_dma', 'osname',
                  'model', 'hardware', 'site_id']
        END AS required
    FROM $csv_lines
    GROUP BY input_name, source_file
)
