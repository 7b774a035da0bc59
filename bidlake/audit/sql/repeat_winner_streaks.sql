WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY buyer ORDER BY contract_day, internal_id) AS place,
           row_number() OVER (PARTITION BY buyer, sole_winner ORDER BY contract_day, internal_id)
               AS own_place
    FROM awards
    WHERE buyer IS NOT NULL AND contract_day IS NOT NULL AND sole_winner IS NOT NULL
)
SELECT arg_min(internal_id, place) AS first_id, buyer, sole_winner AS winner,
       min(contract_day) AS first_day, max(contract_day) AS last_day, count(*) AS awards,
       sum(value) AS total_value
FROM placed
GROUP BY buyer, sole_winner, place - own_place
HAVING count(*) >= 3
