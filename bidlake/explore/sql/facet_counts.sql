SELECT grouping(state) = 1 AS any_state, grouping(year_label) = 1 AS any_year,
       grouping(sector) = 1 AS any_sector, state, year_label, sector, count(*) AS notices,
       count(DISTINCT buyer) AS buyers, sum(emd_amount) FILTER (emd_amount > 0) AS total_emd
FROM notices
GROUP BY CUBE (state, year_label, sector)
HAVING count(*) > 0
