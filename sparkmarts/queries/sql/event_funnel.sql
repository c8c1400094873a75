SELECT site_id, count(*) AS impression_count,
    count(*) FILTER (fclick > 0) AS clicked,
    count(*) FILTER (least(fclick, registration) > 0) AS registered,
    count(*) FILTER (vcontent > 0) AS viewed,
    count(*) FILTER (least(vcontent, vlead) > 0) AS leads,
    count(*) FILTER (least(vcontent, vlead, vsignup + vregistration) > 0) AS signed_up
FROM $impression_facts
GROUP BY site_id
