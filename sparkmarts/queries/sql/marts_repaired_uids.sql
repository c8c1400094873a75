WITH reports AS (
    WITH impressions AS (
        SELECT * REPLACE (nullif(lower(trim(uid, ' ')), '') AS uid) FROM main.impressions
    )
    SELECT *,
        uid IS NULL OR count(DISTINCT fields[1].filled) OVER (PARTITION BY uid) > 5 AS is_placeholder
    FROM $ranked_impressions
),
ad_events AS (SELECT lower(uid) AS uid, tag FROM main.ad_events),
survivors AS (
    SELECT * FROM reports WHERE overall_rank = 1 AND NOT is_placeholder
    UNION ALL BY NAME
    SELECT DISTINCT 'ANONYMOUS' AS uid, reg_date, reg_time, fc_imp_chk, fc_time_chk, utmtr, mm_dma,
        osname, model, hardware, site_id
    FROM reports
    WHERE is_placeholder
)
SELECT * FROM $complete_marts
