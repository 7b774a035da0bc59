WITH years AS (
    SELECT buyer, (year(contract_day) - (month(contract_day) < 4)::INT)::INT AS fiscal_year,
           count(*) AS awards, sum(value) AS total_value, list(month(contract_day)) AS months,
           coalesce(sum(value) FILTER (month(contract_day) = 3), 0) AS march_value
    FROM awards
    WHERE buyer IS NOT NULL AND contract_day IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
)
SELECT buyer, fiscal_year, awards, total_value,
       [len([m FOR m IN months IF m = (n + 3) % 12 + 1]) FOR n IN range(12)] AS monthly_awards,
       march_value, march_value / total_value AS march_share
FROM years
