SELECT mart,
    unnest(['reg_date', replace(mart, 'mart_by_', ''), 'impression_count', 'fclick', 'registration',
            'vcontent', 'vlead', 'vregistration', 'vsignup']) AS column_name,
    count(marts.mart) AS row_count,
    row_count - unnest([count(reg_date), count(dim_value), count(impression_count), count(fclick),
                        count(registration), count(vcontent), count(vlead), count(vregistration),
                        count(vsignup)]) AS null_count
FROM (VALUES ('mart_by_mm_dma'), ('mart_by_site_id'), ('mart_by_hardware')) AS names (mart)
LEFT JOIN $all_dates_run AS marts USING (mart)
GROUP BY mart
