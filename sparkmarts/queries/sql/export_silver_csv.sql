SELECT * REPLACE (
    nullif(reg_time, '') AS reg_time,
    nullif(uid, '') AS uid,
    nullif(site_id, '') AS site_id,
    nullif(tag, '') AS tag
)
FROM (
    SELECT 'impressions_clean' AS table_name, * FROM $silver_impressions
    UNION ALL BY NAME
    SELECT 'events_clean' AS table_name, * FROM $silver_events
)
