SELECT uid, tag, recovered_ts IS NOT NULL AS recovered, recovered_ts, reg_date
FROM $orphan_events
LEFT JOIN (SELECT uid, min(ingestion_ts) AS recovered_ts FROM impression_feed GROUP BY uid) USING (uid)
LEFT JOIN $stream_silver_impressions USING (uid)
