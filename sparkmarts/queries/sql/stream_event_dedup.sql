SELECT uid, tag, min(ingestion_ts) AS first_seen_ts
FROM $clean_event_feed
WHERE uid <> ''
GROUP BY ALL
