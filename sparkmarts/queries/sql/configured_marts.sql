SELECT mart, reg_date, dim_value, count(*) AS impression_count,
    sum(fclick)::BIGINT AS fclick,
    sum(registration)::BIGINT AS registration,
    sum(vcontent)::BIGINT AS vcontent,
    sum(vlead)::BIGINT AS vlead,
    sum(vregistration)::BIGINT AS vregistration,
    sum(vsignup)::BIGINT AS vsignup
FROM (
    SELECT *,
        unnest(['mart_by_osname', 'mart_by_model', 'mart_by_fc_imp_chk', 'mart_by_utmtr']) AS mart,
        unnest([osname, model, fc_imp_chk::TEXT, utmtr::TEXT]) AS dim_value
    FROM $impression_facts
)
GROUP BY ALL
