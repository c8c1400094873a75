SELECT date_trunc('hour', ingestion_ts) AS ingestion_hour,
    count(DISTINCT source_file) AS file_count,
    count(*) AS row_count,
    count(*) FILTER (uid IS NULL) AS null_uid_rows,
    count(*) FILTER (reg_time_ts IS NULL) AS no_time_rows,
    count(*) FILTER (ingestion_ts > reg_time_ts + INTERVAL 24 HOUR) AS late_rows,
    avg(score) AS mean_score
FROM $clean_impression_feed
GROUP BY ALL
