SELECT *
FROM $backfill_run
WHERE reg_date = DATE '2021-08-08'
