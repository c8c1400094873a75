SELECT
    coalesce(later.mart, earlier.mart) AS mart,
    coalesce(later.reg_date, earlier.reg_date) AS reg_date,
    coalesce(later.dim_value, earlier.dim_value) AS dim_value,
    CASE
        WHEN earlier.mart IS NULL THEN 'added'
        WHEN later.mart IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change_type,
    coalesce(later.impression_count, 0) - coalesce(earlier.impression_count, 0) AS impression_count,
    coalesce(later.fclick, 0) - coalesce(earlier.fclick, 0) AS fclick,
    coalesce(later.registration, 0) - coalesce(earlier.registration, 0) AS registration,
    coalesce(later.vcontent, 0) - coalesce(earlier.vcontent, 0) AS vcontent,
    coalesce(later.vlead, 0) - coalesce(earlier.vlead, 0) AS vlead,
    coalesce(later.vregistration, 0) - coalesce(earlier.vregistration, 0) AS vregistration,
    coalesce(later.vsignup, 0) - coalesce(earlier.vsignup, 0) AS vsignup
FROM $marts_keep_null_keys AS earlier
FULL JOIN $marts_late_refresh AS later
    ON earlier.mart = later.mart
    AND earlier.reg_date IS NOT DISTINCT FROM later.reg_date
    AND earlier.dim_value IS NOT DISTINCT FROM later.dim_value
WHERE earlier IS DISTINCT FROM later
