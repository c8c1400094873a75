WITH shares AS (
    SELECT dimension, reg_date, dim_value,
        count(*) / sum(count(*)) OVER (PARTITION BY dimension, reg_date) AS part
    FROM (
        SELECT reg_date, unnest(['mm_dma', 'site_id', 'hardware']) AS dimension,
            unnest([mm_dma::TEXT, site_id, hardware]) AS dim_value
        FROM $silver_impressions
        WHERE uid IS NOT NULL AND reg_date IS NOT NULL
    )
    GROUP BY dimension, reg_date, dim_value
)
SELECT coalesce(later.dimension, earlier.dimension) AS dimension,
    coalesce(later.reg_date, earlier.reg_date + 1) AS reg_date,
    sum(abs(coalesce(later.part, 0) - coalesce(earlier.part, 0))) / 2 AS distance,
    count(*) FILTER (earlier.part IS NULL) AS new_values,
    count(*) FILTER (later.part IS NULL) AS lost_values
FROM shares AS later
FULL JOIN shares AS earlier
    ON earlier.dimension = later.dimension
    AND earlier.reg_date + 1 = later.reg_date
    AND earlier.dim_value IS NOT DISTINCT FROM later.dim_value
GROUP BY 1, 2
HAVING count(later.part) > 0 AND count(earlier.part) > 0
