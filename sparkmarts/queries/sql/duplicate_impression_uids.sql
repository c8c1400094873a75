SELECT uid, count(*) AS impression_count, 'ALL' AS process_date
FROM impressions
GROUP BY uid
HAVING count(*) > 1
