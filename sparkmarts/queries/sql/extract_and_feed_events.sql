SELECT uid, tag FROM ad_events
UNION ALL
SELECT uid, tag FROM event_feed
