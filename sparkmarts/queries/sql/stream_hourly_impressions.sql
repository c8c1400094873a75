SELECT date_trunc('hour', reg_time_ts) AS reg_hour, hardware, count(*) AS report_count
FROM $clean_impression_feed
WHERE ingestion_ts BETWEEN reg_time_ts - INTERVAL 24 HOUR AND reg_time_ts + INTERVAL 24 HOUR
GROUP BY ALL
