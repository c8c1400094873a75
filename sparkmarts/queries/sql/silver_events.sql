SELECT uid, tag, reg_date
FROM $clean_events JOIN $silver_impressions USING (uid)
