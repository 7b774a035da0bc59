-- Leaves out: partitions_written
SELECT table_name, least(row_count, 1000) AS rows_written,
       CASE WHEN row_count > 0 THEN width ELSE 0 END AS column_count
FROM table_figures
JOIN (
    VALUES ('aoc_tenders', 13), ('aoc_details', 19), ('tenders', 20), ('tender_details', 28)
) AS widths(table_name, width) USING (table_name)
