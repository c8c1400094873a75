SELECT reg_date, count(*) AS row_count,
    count(*) FILTER (is_placeholder) AS placeholder_rows,
    count(DISTINCT (reg_time, uid, fc_imp_chk, fc_time_chk, utmtr, mm_dma, osname, model, hardware,
                    site_id)) FILTER (is_placeholder) AS distinct_placeholder_rows,
    count(*) FILTER (is_placeholder AND overall_rank = 1) AS surviving_rows,
    (distinct_placeholder_rows - surviving_rows) / row_count AS lost_share
FROM (
    SELECT *,
        uid IS NULL OR count(DISTINCT fields[1].filled) OVER (PARTITION BY uid) > 5 AS is_placeholder
    FROM $ranked_impressions
)
GROUP BY reg_date
