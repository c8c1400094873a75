SELECT * EXCLUDE (fields, score, overall_rank, daily_rank)
FROM $ranked_impressions
WHERE overall_rank = 1
