WITH documents AS (
    SELECT 'aoc_tenders' AS table_name, year_label, to_json(t) AS cells FROM converted_aoc_tenders t
    UNION ALL SELECT 'aoc_details', year_label, to_json(t) FROM converted_aoc_details t
    UNION ALL SELECT 'tenders', year_label, to_json(t) FROM converted_tenders t
    UNION ALL SELECT 'tender_details', year_label, to_json(t) FROM converted_tender_details t
),
cells AS (
    SELECT table_name, year_label, unnest(json_keys(cells)) AS column_name,
           unnest(cells ->> '$.*') AS cell
    FROM documents
)
SELECT table_name, year_label, column_name, count(*) AS total_rows, count(cell) AS non_null_rows,
       count(*) FILTER (cell = '') AS empty_rows, count(cell) / count(*) AS fraction
FROM cells
WHERE column_name <> 'year_label'
GROUP BY ALL
