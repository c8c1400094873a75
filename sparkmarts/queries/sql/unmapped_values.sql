SELECT 'hardware' AS column_name, hardware AS cleaned_value, count(*) AS row_count,
    count(*) / (SELECT count(*) FROM impressions) AS row_share
FROM $clean_impressions
WHERE hardware NOT IN (
    'mobile_phone', 'desktop', 'tablet', 'connected_device', 'iot_device', 'other_device', 'unknown'
)
GROUP BY hardware
UNION ALL
SELECT 'tag', tag, count(*), count(*) / (SELECT count(*) FROM ad_events)
FROM $clean_events
WHERE tag IS NULL
    OR tag NOT IN ('fclick', 'registration', 'vcontent', 'vlead', 'vregistration', 'vsignup')
GROUP BY tag
