SELECT *
FROM $counted_impressions
WHERE uid IS NOT NULL
