WITH impressions AS $read_impressions_csv,
ad_events AS $read_events_csv
SELECT * FROM $all_dates_run
