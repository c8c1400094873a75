SELECT later.reg_date,
    count(earlier.uid) AS stored_impressions,
    count(*) FILTER (earlier.uid IS NULL) AS new_impressions,
    count(earlier.uid) FILTER (later IS DISTINCT FROM earlier) AS improved_impressions,
    coalesce(sum(event_count), 0)::BIGINT AS late_events
FROM (WITH impressions AS $extract_and_feed_impressions FROM $silver_impressions_per_date) AS later
SEMI JOIN $scheduled_dates USING (reg_date)
LEFT JOIN $silver_impressions_per_date AS earlier USING (reg_date, uid)
LEFT JOIN (SELECT uid, count(*) AS event_count FROM $clean_event_feed GROUP BY uid) USING (uid)
WHERE later.uid IS NOT NULL
GROUP BY ALL
HAVING greatest(new_impressions, improved_impressions, late_events) > 0
