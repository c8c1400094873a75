SELECT if(survivors.uid IS NULL, 'orphan_events', 'events_clean') AS table_name,
    events.uid, tag, reg_date, ingestion_ts::DATE AS batch_date
FROM (FROM $clean_events UNION ALL BY NAME FROM $clean_event_feed) AS events
LEFT JOIN $silver_impressions AS survivors ON events.uid = survivors.uid
