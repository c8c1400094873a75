-- Each scored report's rank among those of its uid: over all dates, and within its own date.
SELECT
    * EXCLUDE (merit),
    row_number() OVER (PARTITION BY uid ORDER BY merit) AS overall_rank,
    row_number() OVER (PARTITION BY uid, reg_date ORDER BY merit) AS daily_rank
FROM (
    SELECT *, row_number() OVER (
        ORDER BY score DESC, reg_time_ts NULLS LAST, site_id NULLS LAST, hardware, osname, model,
            mm_dma NULLS LAST, utmtr NULLS LAST, fc_imp_chk NULLS LAST, fc_time_chk NULLS LAST,
            reg_time NULLS LAST
    ) AS merit
    FROM $scored_impressions
)
