WITH days AS (
    SELECT winner, contract_day + passed::INT AS day, count(*) AS running,
           count(*) FILTER (passed = 0) AS started
    FROM (
        SELECT winner, contract_day, unnest(range(completion_period_days)) AS passed
        FROM wins WHERE contract_day IS NOT NULL AND completion_period_days BETWEEN 1 AND 3650
    )
    GROUP BY ALL
)
SELECT winner, sum(started)::BIGINT AS contracts, max(running) AS peak_contracts,
       first(day ORDER BY running DESC, day) AS peak_day, count(*) AS busy_days
FROM days
GROUP BY winner
