SELECT unnest(generate_series(DATE '2021-07-21', DATE '2021-08-09', INTERVAL 1 DAY))::DATE AS reg_date
