WITH sides AS (
    SELECT 'old' AS side, year_label FROM converted_tenders
    UNION ALL SELECT 'new', year_label FROM merged_tenders
    UNION ALL SELECT 'out', year_label FROM (FROM converted_tenders EXCEPT ALL FROM merged_tenders)
    UNION ALL SELECT 'in', year_label FROM (FROM merged_tenders EXCEPT ALL FROM converted_tenders)
)
SELECT year_label,
       count(*) FILTER (side = 'old') AS old_rows, count(*) FILTER (side = 'new') AS new_rows,
       count(*) FILTER (side = 'out') AS rows_removed, count(*) FILTER (side = 'in') AS rows_added,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed'
            WHEN rows_removed + rows_added > 0 THEN 'changed' ELSE 'same' END AS status
FROM sides
GROUP BY year_label
