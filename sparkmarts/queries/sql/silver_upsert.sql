SELECT merged.*,
    CASE
        WHEN earlier.hardware IS NULL THEN 'inserted'
        WHEN merged IS DISTINCT FROM earlier THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM (WITH impressions AS $extract_and_feed_impressions FROM $silver_impressions) AS merged
LEFT JOIN $silver_impressions AS earlier ON merged.uid IS NOT DISTINCT FROM earlier.uid
