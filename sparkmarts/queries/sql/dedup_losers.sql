SELECT * EXCLUDE (fields, score, overall_rank, daily_rank),
    score AS _quality_score, overall_rank AS _dedup_rank, 'ALL' AS process_date
FROM $ranked_impressions
WHERE overall_rank > 1
