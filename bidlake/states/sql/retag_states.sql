WITH retagged AS (
    SELECT org_name, arg_min(state, needle_rank) AS new_state
    FROM (SELECT DISTINCT org_name, ' ' || @normal_form(org_name) || ' ' AS padded FROM aoc_tenders)
    JOIN needles ON length(needle) >= 3 AND contains(padded, ' ' || needle || ' ')
    GROUP BY org_name
)
SELECT year_label, state AS old_state, new_state, count(*) AS row_count,
       count(DISTINCT org_name) AS organisations
FROM converted_aoc_tenders LEFT JOIN retagged USING (org_name)
WHERE state IS DISTINCT FROM new_state
GROUP BY ALL
