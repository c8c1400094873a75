WITH daily AS (
    SELECT site_id, reg_date, count(*) AS shown
    FROM $silver_impressions
    WHERE uid IS NOT NULL AND site_id IS NOT NULL AND reg_date IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT site_id, unnest((SELECT list(DISTINCT reg_date) FROM daily)) AS reg_date
    FROM (SELECT DISTINCT site_id FROM daily)
)
SELECT *,
    CASE
        WHEN impression_count >= 3 * baseline + 10 THEN 'spike'
        WHEN baseline >= 3 * impression_count + 10 THEN 'drop'
    END AS anomaly
FROM (
    SELECT site_id, reg_date, coalesce(shown, 0) AS impression_count,
        (median(coalesce(shown, 0)) OVER week_before)::BIGINT AS baseline
    FROM calendar LEFT JOIN daily USING (site_id, reg_date)
    WINDOW week_before AS (
        PARTITION BY site_id ORDER BY reg_date
        RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
    QUALIFY count(*) OVER week_before = 7
)
WHERE anomaly IS NOT NULL
