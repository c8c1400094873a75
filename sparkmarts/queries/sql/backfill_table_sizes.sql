-- The rows that a backfill stores per table and date, apart from its metrics.
WITH reports AS (
    SELECT * FROM $ranked_impressions SEMI JOIN $scheduled_dates USING (reg_date)
),
attached AS (
    SELECT reg_date, uid, tag FROM reports JOIN $clean_events USING (uid) WHERE daily_rank = 1
)
SELECT table_name, reg_date, count(*) AS row_count
FROM (
    SELECT 'impressions_clean' AS table_name, reg_date FROM reports WHERE daily_rank = 1
    UNION ALL SELECT 'duplicate_impression_uids', reg_date FROM reports WHERE daily_rank = 2
    UNION ALL SELECT 'deduplicated_impression_rows', reg_date FROM reports WHERE daily_rank > 1
    UNION ALL SELECT 'events_clean', reg_date FROM attached
    UNION ALL SELECT 'duplicate_event_pairs', reg_date FROM attached
        GROUP BY reg_date, uid, tag HAVING count(*) > 1
    UNION ALL SELECT 'orphan_events', unnest((SELECT list(reg_date) FROM $scheduled_dates))
        FROM $orphan_events
    UNION ALL SELECT mart, reg_date FROM $backfill_run
)
GROUP BY ALL
