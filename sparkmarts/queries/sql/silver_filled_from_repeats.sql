WITH cells AS (
    SELECT uid, overall_rank, unnest(fields[:8], recursive := true) FROM $ranked_impressions
),
borrowed AS (
    SELECT uid, string_agg(name, ',' ORDER BY place) AS names, map(list(name), list(agreed)) AS found
    FROM (
        SELECT uid, place, name, any_value(filled) AS agreed
        FROM cells
        GROUP BY ALL
        HAVING count(DISTINCT filled) = 1 AND count(filled) FILTER (overall_rank = 1) = 0
    )
    GROUP BY uid
)
SELECT
    survivors.* REPLACE (
        coalesce(found['fc_imp_chk']::INT, fc_imp_chk) AS fc_imp_chk,
        coalesce(found['fc_time_chk']::INT, fc_time_chk) AS fc_time_chk,
        coalesce(found['utmtr']::INT, utmtr) AS utmtr,
        coalesce(found['mm_dma']::INT, mm_dma) AS mm_dma,
        coalesce(found['osname'], osname) AS osname,
        coalesce(found['model'], model) AS model,
        coalesce(found['hardware'], hardware) AS hardware,
        coalesce(found['site_id'], site_id) AS site_id
    ),
    coalesce(names, '') AS borrowed_columns
FROM $silver_impressions AS survivors LEFT JOIN borrowed USING (uid)
WHERE uid IS NOT NULL
