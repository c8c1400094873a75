SELECT reg_date, hardware, tag, count(*) AS event_count, count(DISTINCT uid) AS impressions_with_tag
FROM $clean_events JOIN $silver_impressions USING (uid)
GROUP BY ALL
