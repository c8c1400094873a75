WITH counts AS (
    SELECT reg_date,
        coalesce(max(row_count) FILTER (table_name = 'impressions_clean'), 0) AS impression_rows,
        coalesce(max(row_count) FILTER (table_name LIKE 'deduplicated%'), 0) AS loser_rows,
        coalesce(max(row_count) FILTER (table_name = 'events_clean'), 0) AS event_rows,
        coalesce(sum(row_count) FILTER (table_name LIKE 'mart_by_%'), 0)::BIGINT AS mart_rows
    FROM $scheduled_dates LEFT JOIN $backfill_table_sizes USING (reg_date)
    GROUP BY reg_date
)
SELECT reg_date::TEXT AS process_date, impression_rows, loser_rows, event_rows,
    concat_ws(',',
        CASE WHEN impression_rows = 0 OR event_rows = 0 THEN 'empty' END,
        CASE WHEN 4 * loser_rows > impression_rows THEN 'duplicates' END,
        CASE WHEN 4 * abs(impression_rows - previous) > previous THEN 'volume' END
    ) AS failed_checks,
    if(failed_checks = '', mart_rows, 0) AS published_rows,
    mart_rows - published_rows AS held_rows
FROM (SELECT *, lag(impression_rows) OVER (ORDER BY reg_date) AS previous FROM counts)
