WITH impressions AS (SELECT * EXCLUDE (ingestion_ts, source_file) FROM impression_feed)
SELECT * FROM $silver_impressions
