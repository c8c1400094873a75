SELECT reg_date,
    count(uid) FILTER (daily_rank = 1) AS daily_impressions,
    count(uid) FILTER (overall_rank = 1) AS overall_impressions,
    coalesce(sum(event_count) FILTER (daily_rank = 1), 0)::BIGINT AS daily_events,
    coalesce(sum(event_count) FILTER (overall_rank = 1), 0)::BIGINT AS overall_events
FROM $ranked_impressions
LEFT JOIN (SELECT uid, count(*) AS event_count FROM $clean_events GROUP BY uid) USING (uid)
WHERE reg_date IS NOT NULL
GROUP BY reg_date
