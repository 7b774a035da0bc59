SELECT buyer, count(*) FILTER (value <= 500000) AS just_under,
       count(*) FILTER (value > 500000) AS just_over,
       (just_under - just_over) / sqrt(count(*)) AS z_score
FROM awards
WHERE buyer IS NOT NULL AND value > 450000 AND value <= 550000
GROUP BY buyer
