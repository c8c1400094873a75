WITH impressions AS (SELECT * FROM impression_feed),
ad_events AS (SELECT uid, tag FROM event_feed)
SELECT * FROM $marts_keep_null_keys
