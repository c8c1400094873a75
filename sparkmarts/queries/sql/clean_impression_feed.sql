WITH impressions AS (SELECT * FROM impression_feed)
SELECT * FROM $scored_impressions
