-- Leaves out: size_bytes, file_sha256
SELECT coalesce(table_name, 'ALL') AS table_name, coalesce(year_label, 'ALL') AS year_label,
       count(DISTINCT (table_name, year_label)) AS partition_count, count(*) AS row_count,
       CASE WHEN grouping(year_label) = 0 THEN coalesce(min(scraped_at), '') END AS scraped_at_min,
       CASE WHEN grouping(year_label) = 0 THEN coalesce(max(scraped_at), '') END AS scraped_at_max
FROM kept_rows
GROUP BY ROLLUP (table_name, year_label)
