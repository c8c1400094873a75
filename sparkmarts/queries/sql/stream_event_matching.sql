SELECT uid, tag, ingestion_ts,
    EXISTS (
        SELECT 1
        FROM impression_feed AS shown
        WHERE shown.uid = followed.uid
            AND shown.ingestion_ts >= followed.ingestion_ts - INTERVAL 72 HOUR
            AND shown.ingestion_ts <= followed.ingestion_ts + INTERVAL 6 HOUR
    ) AS matched
FROM $clean_event_feed AS followed
