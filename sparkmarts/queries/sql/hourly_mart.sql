WITH busy AS (
    SELECT date_trunc('hour', reg_time_ts) AS reg_hour, hardware, count(*) AS impression_count,
        sum(fclick)::BIGINT AS fclick,
        sum(registration)::BIGINT AS registration,
        sum(vcontent)::BIGINT AS vcontent,
        sum(vlead)::BIGINT AS vlead,
        sum(vregistration)::BIGINT AS vregistration,
        sum(vsignup)::BIGINT AS vsignup
    FROM $impression_facts
    WHERE reg_date IS NOT NULL
    GROUP BY ALL
),
every_hour AS (
    SELECT DISTINCT reg_hour::DATE + to_hours(unnest(range(24))) AS reg_hour FROM busy
)
SELECT reg_hour, hardware, coalesce(COLUMNS(busy.* EXCLUDE (reg_hour, hardware)), 0)
FROM (
    SELECT unnest((SELECT list(reg_hour) FROM every_hour)) AS reg_hour, hardware
    FROM (SELECT DISTINCT hardware FROM busy)
)
LEFT JOIN busy USING (reg_hour, hardware)
