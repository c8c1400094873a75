SELECT *
FROM $backfill_run_metrics
WHERE process_date = '2021-08-08'
