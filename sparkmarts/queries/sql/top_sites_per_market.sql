SELECT mm_dma,
    row_number() OVER (PARTITION BY mm_dma ORDER BY count(*) DESC, site_id)::INT AS site_rank,
    site_id, count(*) AS impression_count, sum(fclick)::BIGINT AS clicks,
    count(*) / sum(count(*)) OVER (PARTITION BY mm_dma) AS market_share
FROM $impression_facts
WHERE mm_dma IS NOT NULL AND site_id IS NOT NULL
GROUP BY mm_dma, site_id
QUALIFY site_rank <= 10
