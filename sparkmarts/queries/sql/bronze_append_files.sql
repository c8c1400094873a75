SELECT input_name, source_file, min(ingestion_ts) AS arrived_ts,
    CASE WHEN min(ingestion_ts) < TIMESTAMP '2021-08-13' THEN 1 ELSE 2 END AS load_no,
    count(*) AS row_count
FROM (
    SELECT 'impressions' AS input_name, source_file, ingestion_ts FROM impression_feed
    UNION ALL
    SELECT 'events', source_file, ingestion_ts FROM event_feed
)
GROUP BY ALL
