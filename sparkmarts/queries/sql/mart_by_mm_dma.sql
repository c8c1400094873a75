SELECT reg_date, dim_value::INT AS mm_dma, * EXCLUDE (mart, reg_date, dim_value)
FROM $all_dates_run
WHERE mart = 'mart_by_mm_dma'
