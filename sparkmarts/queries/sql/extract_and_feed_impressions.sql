SELECT * FROM impressions
UNION ALL
SELECT * EXCLUDE (ingestion_ts, source_file) FROM impression_feed
