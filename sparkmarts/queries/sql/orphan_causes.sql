SELECT cause, tag, count(*) AS event_count, count(DISTINCT uid) AS uid_count
FROM (
    SELECT *,
        CASE
            WHEN uid IS NULL OR uid = '' THEN 'no_uid'
            WHEN uid IN (SELECT trim(uid, ' ') FROM impressions) THEN 'padded_impression_uid'
            WHEN lower(uid) IN (SELECT lower(trim(uid, ' ')) FROM impressions) THEN 'case_differs'
            ELSE 'unknown_uid'
        END AS cause
    FROM $orphan_events
)
GROUP BY ALL
