SELECT uid, tag, 'ALL' AS process_date
FROM $clean_events ANTI JOIN impressions USING (uid)
