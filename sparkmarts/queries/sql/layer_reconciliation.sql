SELECT *, mart_impressions = silver_uids AND mart_events = counted_events AS balanced
FROM (
    SELECT layers.*, coalesce(counted_events, 0) AS counted_events,
        coalesce(mart_impressions, 0) AS mart_impressions, coalesce(mart_events, 0) AS mart_events
    FROM (
        SELECT unnest(['mart_by_mm_dma', 'mart_by_site_id', 'mart_by_hardware']) AS mart, reg_date,
            count(*) AS clean_rows,
            count(*) FILTER (overall_rank > 1) AS loser_rows,
            count(*) FILTER (overall_rank = 1) AS silver_rows,
            count(uid) FILTER (overall_rank = 1) AS silver_uids
        FROM $ranked_impressions
        GROUP BY reg_date
    ) AS layers
    LEFT JOIN (
        SELECT reg_date, count(*) AS counted_events
        FROM $silver_events
        WHERE tag IN ('fclick', 'registration', 'vcontent', 'vlead', 'vregistration', 'vsignup')
        GROUP BY ALL
    ) AS attached ON attached.reg_date IS NOT DISTINCT FROM layers.reg_date
    LEFT JOIN (
        SELECT mart, reg_date, sum(impression_count)::BIGINT AS mart_impressions,
            sum(fclick + registration + vcontent + vlead + vregistration + vsignup)::BIGINT
                AS mart_events
        FROM $all_dates_run
        GROUP BY ALL
    ) AS gold ON gold.mart = layers.mart AND gold.reg_date IS NOT DISTINCT FROM layers.reg_date
)
