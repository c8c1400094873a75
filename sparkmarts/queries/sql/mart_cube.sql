SELECT
    concat_ws(
        ',',
        CASE WHEN grouping(reg_date) = 0 THEN 'reg_date' END,
        CASE WHEN grouping(mm_dma) = 0 THEN 'mm_dma' END,
        CASE WHEN grouping(hardware) = 0 THEN 'hardware' END
    ) AS grouped_by,
    reg_date, mm_dma, hardware, count(*) AS impression_count,
    sum(fclick)::BIGINT AS fclick,
    sum(registration)::BIGINT AS registration,
    sum(vcontent)::BIGINT AS vcontent,
    sum(vlead)::BIGINT AS vlead,
    sum(vregistration)::BIGINT AS vregistration,
    sum(vsignup)::BIGINT AS vsignup
FROM $impression_facts
GROUP BY CUBE (reg_date, mm_dma, hardware)
HAVING count(*) > 0
