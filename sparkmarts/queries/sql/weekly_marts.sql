WITH weekly AS (
    SELECT mart, date_trunc('week', reg_date)::DATE AS week_start, dim_value,
        sum(impression_count)::BIGINT AS impression_count,
        sum(fclick)::BIGINT AS fclick,
        sum(registration)::BIGINT AS registration,
        sum(vcontent)::BIGINT AS vcontent,
        sum(vlead)::BIGINT AS vlead,
        sum(vregistration)::BIGINT AS vregistration,
        sum(vsignup)::BIGINT AS vsignup,
        (count(*) FILTER (impression_count > 0))::INT AS active_days
    FROM $marts_keep_null_keys
    WHERE reg_date IS NOT NULL
    GROUP BY ALL
)
SELECT later.*, later.impression_count / nullif(earlier.impression_count, 0) - 1 AS impression_growth
FROM weekly AS later
LEFT JOIN weekly AS earlier
    ON earlier.mart = later.mart
    AND earlier.week_start + 7 = later.week_start
    AND earlier.dim_value IS NOT DISTINCT FROM later.dim_value
