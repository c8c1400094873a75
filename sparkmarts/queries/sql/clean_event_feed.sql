WITH ad_events AS (SELECT * FROM event_feed)
SELECT * FROM $clean_events
