WITH scoped AS (
    SELECT * FROM awards
    LEFT JOIN (SELECT tender, min(sector) AS sector FROM notices GROUP BY tender) USING (tender)
    JOIN (VALUES ('all', 0), ('state', 1), ('state_years', 2), ('state_years_sector', 3))
        AS scopes(scope_name, filters)
        ON (filters < 1 OR state = 'Velmora Uplands')
       AND (filters < 2 OR year BETWEEN 2020 AND 2025)
       AND (filters < 3 OR sector = 'Civil Works')
    WHERE buyer IS NOT NULL
),
dated AS (FROM scoped WHERE contract_day IS NOT NULL AND sole_winner IS NOT NULL),
buyers AS (
    SELECT scope_name, buyer, min(state) AS state, count(*) AS awards, sum(value) AS total_value,
           count(*) FILTER (bids = 1) AS single_bid_awards,
           list(value ORDER BY value) FILTER (value IS NOT NULL) AS amounts
    FROM scoped GROUP BY ALL
),
concentration AS (
    SELECT scope_name, buyer, sum(money * money) / sum(money) / sum(money) AS hhi
    FROM (
        SELECT scope_name, buyer, winner, sum(value / len(winners)) AS money
        FROM scoped, unnest(winners) AS firms(winner) WHERE value IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
),
splits AS (
    SELECT scope_name, buyer, count(*) AS split_windows
    FROM (
        SELECT DISTINCT scope_name, buyer, sole_winner, contract_day
        FROM dated WHERE value <= 500000
        WINDOW span AS (
            PARTITION BY scope_name, buyer, sole_winner ORDER BY contract_day
            RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW
        )
        QUALIFY count(*) OVER span >= 3 AND sum(value) OVER span > 500000
    )
    GROUP BY ALL
),
runs AS (
    SELECT scope_name, buyer, count(*) FILTER (size >= 3) AS streaks
    FROM (
        SELECT scope_name, buyer, sole_winner, run, count(*) AS size
        FROM (
            SELECT *, row_number() OVER (everyone ORDER BY contract_day, internal_id)
                      - row_number() OVER (own ORDER BY contract_day, internal_id) AS run
            FROM dated
            WINDOW everyone AS (PARTITION BY scope_name, buyer),
                   own AS (PARTITION BY scope_name, buyer, sole_winner)
        )
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT scope_name, buyer, state, awards, total_value, single_bid_awards, hhi,
       coalesce(split_windows, 0) AS split_windows, coalesce(streaks, 0) AS streaks,
       CASE WHEN len(amounts) >= 10
            THEN len([x FOR x IN amounts IF x > 50 * middle OR x * 50 < middle]) ELSE 0 END
           AS outliers
FROM (SELECT *, amounts[(len(amounts) + 1) // 2] AS middle FROM buyers)
LEFT JOIN concentration USING (scope_name, buyer)
LEFT JOIN splits USING (scope_name, buyer)
LEFT JOIN runs USING (scope_name, buyer)
