SELECT uid, tag, count(*) AS event_count, 'ALL' AS process_date
FROM $silver_events
GROUP BY uid, tag
HAVING count(*) > 1
