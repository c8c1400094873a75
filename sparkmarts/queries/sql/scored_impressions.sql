-- Cleaned reports with `fields`, the name and filled value of each scored column, and their score.
SELECT *, len(list_filter(fields, lambda field: field.filled IS NOT NULL))::INT AS score
FROM (
    SELECT *, list_transform(
        list_zip(
            ['site_id', 'hardware', 'osname', 'model', 'mm_dma', 'utmtr', 'fc_imp_chk',
             'fc_time_chk', 'reg_time_ts'],
            [site_id, hardware, osname, model, mm_dma::TEXT, utmtr::TEXT, fc_imp_chk::TEXT,
             fc_time_chk::TEXT, reg_time_ts::TEXT]),
        lambda pair, place: {
            place: place,
            name: pair[1],
            filled: CASE WHEN lower(trim(pair[2], ' ')) NOT IN ('', 'null', 'none', 'nan', 'unknown')
                THEN pair[2] END
        }) AS fields
    FROM $clean_impressions
)
