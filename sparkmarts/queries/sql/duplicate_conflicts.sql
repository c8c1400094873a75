WITH reports AS (SELECT * FROM $scored_impressions WHERE uid IS NOT NULL),
disputed AS (
    SELECT uid, place, name
    FROM (SELECT uid, unnest(fields, recursive := true) FROM reports)
    GROUP BY ALL
    HAVING count(DISTINCT filled) > 1
)
SELECT uid, count(*) AS row_count,
    count(DISTINCT (site_id, hardware, osname, model, mm_dma, utmtr, fc_imp_chk, fc_time_chk,
                    reg_time_ts)) AS version_count,
    count(DISTINCT reg_date) AS date_count,
    (SELECT coalesce(string_agg(name, ',' ORDER BY place), '')
     FROM disputed WHERE disputed.uid = reports.uid) AS conflicting_columns
FROM reports
GROUP BY uid
HAVING count(*) > 1
