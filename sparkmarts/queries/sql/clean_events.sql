SELECT * REPLACE (trim(uid, ' ') AS uid, lower(trim(tag, ' ')) AS tag)
FROM ad_events
