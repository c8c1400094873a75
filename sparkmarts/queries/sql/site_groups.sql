WITH RECURSIVE pairs AS (
    SELECT DISTINCT uid, site_id FROM $scored_impressions WHERE fields[1].filled IS NOT NULL
),
linking AS (SELECT * FROM pairs QUALIFY count(*) OVER (PARTITION BY uid) BETWEEN 2 AND 5),
links AS (
    SELECT DISTINCT here.site_id AS member, there.site_id AS neighbour
    FROM linking AS here JOIN linking AS there USING (uid)
),
reached (site_id, member) AS (
    SELECT site_id, site_id FROM pairs
    UNION
    SELECT site_id, neighbour FROM reached JOIN links USING (member)
)
SELECT site_id, min(member) AS group_id, count(*) AS group_size
FROM reached
GROUP BY site_id
