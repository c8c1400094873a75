SELECT site_id, reg_date, count(*) AS impression_count,
    (sum(count(*)) OVER trailing_week)::BIGINT AS impressions_7d,
    (sum(sum(fclick)) OVER trailing_week)::BIGINT AS clicks_7d,
    clicks_7d / impressions_7d AS click_rate_7d,
    (sum(count(*)) OVER (PARTITION BY site_id ORDER BY reg_date))::BIGINT AS impressions_to_date
FROM $impression_facts
WHERE site_id IS NOT NULL AND reg_date IS NOT NULL
GROUP BY site_id, reg_date
WINDOW trailing_week AS (
    PARTITION BY site_id ORDER BY reg_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW
)
