-- Leaves out: approx_winners
SELECT ['state_year', 'state', 'all'][grouping(state) + grouping(year_label) + 1] AS grain,
       state, year_label, count(*) AS awards
FROM awards
WHERE len(winners) > 0
GROUP BY ROLLUP (state, year_label)
HAVING count(*) > 0
