WITH survivors AS $silver_impressions
SELECT * FROM $classic_marts
