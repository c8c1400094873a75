SELECT tag, ceil(epoch(ingestion_ts - first_seen_ts) / 3600)::BIGINT AS delay_hours,
    count(*) AS event_count
FROM $clean_event_feed
LEFT JOIN (
    SELECT uid, min(ingestion_ts) AS first_seen_ts
    FROM $clean_impression_feed
    GROUP BY uid
    HAVING count(DISTINCT fields[1].filled) <= 5
) USING (uid)
GROUP BY ALL
