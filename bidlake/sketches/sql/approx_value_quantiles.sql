-- Leaves out: approx_value
SELECT state, unnest([25, 50, 75, 90, 99]) AS percentile, count(*) AS awards,
       min(value) AS min_value, max(value) AS max_value
FROM awards
WHERE value IS NOT NULL
GROUP BY state
