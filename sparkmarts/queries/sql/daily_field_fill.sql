SELECT reg_date, name AS column_name,
    count(*) AS clean_rows,
    avg((filled IS NOT NULL)::INT) AS clean_fill_rate,
    count(*) FILTER (overall_rank = 1) AS silver_rows,
    avg((filled IS NOT NULL)::INT) FILTER (overall_rank = 1) AS silver_fill_rate
FROM (SELECT reg_date, overall_rank, unnest(fields, recursive := true) FROM $ranked_impressions)
GROUP BY ALL
