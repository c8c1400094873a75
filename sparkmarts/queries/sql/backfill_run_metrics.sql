WITH metrics (metric_name, table_name, of_input) AS (
    VALUES
        ('impressions_input_rows', NULL, (SELECT count(*) FROM impressions)),
        ('events_input_rows', NULL, (SELECT count(*) FROM ad_events)),
        ('total_duplicated_impression_uids', NULL, (SELECT count(*) FROM $duplicate_impression_uids)),
        ('total_deduplicated_impression_rows', NULL, (SELECT count(*) FROM $dedup_losers)),
        ('total_orphan_events', NULL, (SELECT count(*) FROM $orphan_events)),
        ('duplicated_event_pairs', NULL, (
            SELECT count(*) FROM (SELECT 1 FROM $clean_events GROUP BY uid, tag HAVING count(*) > 1)
        )),
        ('impressions_silver_rows_for_process_date', 'impressions_clean', NULL),
        ('events_for_proccesed_date', 'events_clean', NULL),
        ('duplicated_impression_uids_for_process_date', 'duplicate_impression_uids', NULL),
        ('duplicated_impression_rows_for_process_date', 'deduplicated_impression_rows', NULL),
        ('duplicated_event_pair_groups_for_process_date', 'duplicate_event_pairs', NULL),
        ('orphan_event_rows_for_process_date', NULL, 0),
        ('mart_by_mm_dma_rows', 'mart_by_mm_dma', NULL),
        ('mart_by_site_id_rows', 'mart_by_site_id', NULL),
        ('mart_by_hardware_rows', 'mart_by_hardware', NULL)
)
SELECT reg_date::TEXT AS process_date, metric_name,
    coalesce(of_input, row_count, 0)::TEXT AS metric_value
FROM (SELECT *, unnest((SELECT list(reg_date) FROM $scheduled_dates)) AS reg_date FROM metrics)
LEFT JOIN $backfill_table_sizes USING (table_name, reg_date)
