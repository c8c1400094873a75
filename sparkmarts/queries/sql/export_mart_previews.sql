SELECT mart,
    row_number() OVER (
        PARTITION BY mart
        ORDER BY reg_date NULLS FIRST,
            CASE mart WHEN 'mart_by_mm_dma' THEN marts.dim_value::INT END NULLS FIRST,
            marts.dim_value NULLS FIRST,
            fclick, registration, vcontent, vlead, vregistration, vsignup
    )::INT AS row_no,
    * EXCLUDE (mart) REPLACE (nullif(dim_value, '') AS dim_value)
FROM $all_dates_run AS marts
QUALIFY row_no <= 1000
