-- The three marts of a table `survivors`, which the including statement defines. Null is a value.
SELECT mart, reg_date, dim_value, count(placed.uid) AS impression_count,
    coalesce(sum(fclick), 0)::BIGINT AS fclick,
    coalesce(sum(registration), 0)::BIGINT AS registration,
    coalesce(sum(vcontent), 0)::BIGINT AS vcontent,
    coalesce(sum(vlead), 0)::BIGINT AS vlead,
    coalesce(sum(vregistration), 0)::BIGINT AS vregistration,
    coalesce(sum(vsignup), 0)::BIGINT AS vsignup
FROM (
    SELECT uid, reg_date,
        unnest(['mart_by_mm_dma', 'mart_by_site_id', 'mart_by_hardware']) AS mart,
        unnest([mm_dma::TEXT, site_id, hardware]) AS dim_value
    FROM survivors
) AS placed
LEFT JOIN $event_counts_per_uid USING (uid)
GROUP BY ALL
