SELECT dimension, dim_value, tag, count(*) AS impression_count,
    sum(tagged)::BIGINT AS event_count,
    1000 * sum(tagged) / count(*) AS events_per_thousand,
    avg((tagged > 0)::INT) AS response_rate
FROM (
    SELECT *, unnest(['mm_dma', 'site_id', 'hardware']) AS dimension,
        unnest([mm_dma::TEXT, site_id, hardware]) AS dim_value
    FROM $impression_facts
) UNPIVOT (tagged FOR tag IN (fclick, registration, vcontent, vlead, vregistration, vsignup))
GROUP BY ALL
