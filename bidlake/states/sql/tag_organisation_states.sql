WITH names AS (
    SELECT coalesce(org_name, organisation_name) AS organisation, count(*) AS row_count
    FROM kept_rows
    WHERE table_name IN ('aoc_tenders', 'tenders') AND organisation IS NOT NULL
    GROUP BY ALL
)
SELECT organisation, row_count, normal_form, arg_min(needle, needle_rank) AS needle,
       arg_min(state, needle_rank) AS state, list_sort(list_distinct(list(state))) AS all_states
FROM (SELECT *, @normal_form(organisation) AS normal_form FROM names)
LEFT JOIN needles ON contains(' ' || normal_form || ' ', ' ' || needle || ' ')
GROUP BY ALL
