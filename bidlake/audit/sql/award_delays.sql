SELECT state, year_label, count(*) AS listings, count(*) FILTER (delay < 0) AS negative_delays,
       avg(delay) AS mean_days, list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_days,
       list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_days, max(delay) AS max_days
FROM (
    SELECT *, (@sound_day(aoc_date) - @sound_day(closing_date))::INT AS delay
    FROM converted_aoc_tenders
)
WHERE delay IS NOT NULL
GROUP BY state, year_label
