SELECT site_id, count(*) AS impression_count, count(*) FILTER (fclick > 0) AS clicked_count,
    sum(p) AS expected_clicked,
    (clicked_count - expected_clicked) / nullif(sqrt(sum(p * (1 - p))), 0) AS z_score
FROM (SELECT *, avg((fclick > 0)::INT) OVER (PARTITION BY hardware) AS p FROM $impression_facts)
WHERE site_id IS NOT NULL
GROUP BY site_id
HAVING expected_clicked >= 5 AND abs(z_score) >= 3
