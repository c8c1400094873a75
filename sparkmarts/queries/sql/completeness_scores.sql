SELECT uid, reg_time_ts, score AS quality_score,
    coalesce(array_to_string([field.name FOR field IN fields IF field.filled IS NULL], ','), '')
        AS unfilled_columns
FROM $scored_impressions
