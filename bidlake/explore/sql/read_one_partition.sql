SELECT internal_id, year, aoc_date, tender_id, org_name, state, year_label
FROM converted_aoc_tenders
WHERE year > 2030
