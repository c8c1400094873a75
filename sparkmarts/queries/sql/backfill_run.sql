WITH survivors AS (
    SELECT * FROM $silver_impressions_per_date SEMI JOIN $scheduled_dates USING (reg_date)
)
SELECT * FROM $classic_marts
