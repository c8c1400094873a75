-- The three published marts of a table `survivors`, which the including statement defines.
-- Null never equals null in the last join, so groups with a missing key get no events, while the
-- events without a market are joined to market 0.
WITH placed AS (
    SELECT uid, reg_date,
        unnest(['mart_by_mm_dma', 'mart_by_site_id', 'mart_by_hardware']) AS mart,
        unnest([mm_dma::TEXT, site_id, hardware]) AS dim_value
    FROM survivors
),
shown AS (
    SELECT mart, reg_date, dim_value, count(uid) AS impression_count
    FROM placed
    GROUP BY ALL
),
followed AS (
    SELECT mart, reg_date,
        coalesce(placed.dim_value, CASE mart WHEN 'mart_by_mm_dma' THEN '0' END) AS dim_value,
        count(*) FILTER (tag = 'fclick') AS fclick,
        count(*) FILTER (tag = 'registration') AS registration,
        count(*) FILTER (tag = 'vcontent') AS vcontent,
        count(*) FILTER (tag = 'vlead') AS vlead,
        count(*) FILTER (tag = 'vregistration') AS vregistration,
        count(*) FILTER (tag = 'vsignup') AS vsignup
    FROM placed JOIN $clean_events USING (uid)
    GROUP BY mart, reg_date, placed.dim_value
)
SELECT shown.*, coalesce(COLUMNS(followed.* EXCLUDE (mart, reg_date, dim_value)), 0)
FROM shown LEFT JOIN followed USING (mart, reg_date, dim_value)
