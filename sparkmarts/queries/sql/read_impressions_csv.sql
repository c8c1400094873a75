SELECT fields[1] AS reg_time, fields[2] AS uid, integers[3] AS fc_imp_chk, integers[4] AS fc_time_chk,
    integers[5] AS utmtr, integers[6] AS mm_dma, fields[7] AS osname, fields[8] AS model,
    fields[9] AS hardware, fields[10] AS site_id, source_file
FROM $accepted_csv_lines
WHERE input_name = 'impressions'
