WITH impressions AS $extract_and_feed_impressions,
ad_events AS $extract_and_feed_events
SELECT * FROM $marts_keep_null_keys
