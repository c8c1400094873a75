SELECT
    * EXCLUDE (device, parsed) REPLACE (
        coalesce(nullif(lower(trim(osname, ' ')), ''), 'unknown') AS osname,
        coalesce(nullif(lower(trim(model, ' ')), ''), 'unknown') AS model,
        CASE
            WHEN device IN ('mobile phone', 'mobile', 'phone') THEN 'mobile_phone'
            WHEN device = 'media player' THEN 'connected_device'
            WHEN device IN ('refrigerator', 'digital home assistant') THEN 'iot_device'
            WHEN device = 'data collection terminal' THEN 'other_device'
            ELSE device
        END AS hardware,
        regexp_replace(lower(trim(site_id, ' ')), '^www\.', '') AS site_id
    ),
    CASE WHEN strftime(parsed, '%Y-%m-%d %H:%M:%S') = reg_time THEN parsed END AS reg_time_ts,
    reg_time_ts::DATE AS reg_date
FROM (
    SELECT *,
        replace(coalesce(nullif(lower(trim(hardware, ' ')), ''), 'unknown'), '+', ' ') AS device,
        try_strptime(reg_time, '%Y-%m-%d %H:%M:%S') AS parsed
    FROM impressions
)
