SELECT * EXCLUDE (fields, score, overall_rank, daily_rank)
FROM $ranked_impressions
WHERE daily_rank = 1 AND reg_date IS NOT NULL
