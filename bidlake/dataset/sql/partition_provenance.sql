-- Leaves out: the entries that describe the run and the source file
SELECT table_name AS source_table, year_label AS year_partition, count(*)::VARCHAR AS row_count,
       coalesce(min(scraped_at), '') AS scraped_at_min,
       coalesce(max(scraped_at), '') AS scraped_at_max, '9' AS zstd_level
FROM kept_rows
GROUP BY ALL
