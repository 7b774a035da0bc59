SELECT DISTINCT buyer, sole_winner AS winner, contract_day AS window_end,
       min(contract_day) OVER span AS first_day, count(*) OVER span AS awards,
       sum(value) OVER span AS total_value
FROM awards
WHERE buyer IS NOT NULL AND contract_day IS NOT NULL AND sole_winner IS NOT NULL AND value <= 500000
WINDOW span AS (
    PARTITION BY buyer, sole_winner ORDER BY contract_day
    RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW
)
QUALIFY count(*) OVER span >= 3 AND total_value > 500000
