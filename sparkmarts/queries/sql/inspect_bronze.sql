SELECT column_name, column_no::INT AS column_no, data_type, row_count,
    row_count - filled AS null_count
FROM (
    SELECT
        unnest(['reg_time', 'uid', 'fc_imp_chk', 'fc_time_chk', 'utmtr', 'mm_dma', 'osname', 'model',
                'hardware', 'site_id', 'ingestion_ts', 'source_file']) AS column_name,
        unnest(range(1, 13)) AS column_no,
        unnest(['string', 'string', 'int', 'int', 'int', 'int', 'string', 'string', 'string',
                'string', 'timestamp', 'string']) AS data_type,
        count(*) AS row_count,
        unnest([count(reg_time), count(uid), count(fc_imp_chk), count(fc_time_chk), count(utmtr),
                count(mm_dma), count(osname), count(model), count(hardware), count(site_id),
                count(*), count(*)]) AS filled
    FROM impressions
)
