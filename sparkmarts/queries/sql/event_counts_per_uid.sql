SELECT uid,
    count(*) FILTER (tag = 'fclick') AS fclick,
    count(*) FILTER (tag = 'registration') AS registration,
    count(*) FILTER (tag = 'vcontent') AS vcontent,
    count(*) FILTER (tag = 'vlead') AS vlead,
    count(*) FILTER (tag = 'vregistration') AS vregistration,
    count(*) FILTER (tag = 'vsignup') AS vsignup
FROM $clean_events
GROUP BY uid
