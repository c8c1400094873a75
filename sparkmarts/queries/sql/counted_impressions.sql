-- Surviving impressions, the one with a null uid included, with a count for each mart tag.
SELECT shown.*, coalesce(COLUMNS(counts.* EXCLUDE (uid)), 0)
FROM $silver_impressions AS shown
LEFT JOIN $event_counts_per_uid AS counts ON shown.uid = counts.uid
