-- The bounds are the two roots of (p - click_rate)^2 = z^2 p (1 - p) / n.
SELECT fc_imp_chk, fc_time_chk, n AS impression_count, k AS clicked_count, k / n AS click_rate,
    (2 * k + z2 - sqrt(z2 * (z2 + 4 * k * (n - k) / n))) / (2 * (n + z2)) AS click_rate_low,
    (2 * k + z2 + sqrt(z2 * (z2 + 4 * k * (n - k) / n))) / (2 * (n + z2)) AS click_rate_high
FROM (
    SELECT fc_imp_chk, fc_time_chk, count(*) AS n, count(*) FILTER (fclick > 0) AS k,
        pow(1.96, 2) AS z2
    FROM $impression_facts
    GROUP BY fc_imp_chk, fc_time_chk
)
