WITH spend AS (
    SELECT sector, year(contract_day)::INT AS contract_year, count(*) AS awards,
           sum(value) AS total_value
    FROM awards LEFT JOIN (SELECT tender, min(sector) AS sector FROM notices GROUP BY ALL)
        USING (tender)
    WHERE value IS NOT NULL AND contract_day IS NOT NULL
    GROUP BY ALL
)
SELECT now.*, now.total_value / sum(now.total_value) OVER (PARTITION BY now.contract_year)
    AS year_share,
       earlier.total_value AS previous_value, now.total_value / earlier.total_value AS growth_factor
FROM spend AS now
LEFT JOIN spend AS earlier
    ON earlier.sector IS NOT DISTINCT FROM now.sector
        AND earlier.contract_year = now.contract_year - 1
