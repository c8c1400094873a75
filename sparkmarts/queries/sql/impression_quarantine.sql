SELECT raw.*,
    CASE
        WHEN reg_time IS NULL THEN 'no_time'
        WHEN reg_date IS NULL THEN 'bad_time'
        WHEN reg_date NOT BETWEEN DATE '2021-07-21' AND DATE '2021-08-09' THEN 'outside_schedule'
        WHEN uid IS NULL THEN 'no_uid'
    END AS reason
FROM impressions AS raw
LEFT JOIN (SELECT DISTINCT reg_time, reg_date FROM $clean_impressions) USING (reg_time)
WHERE reason IS NOT NULL
