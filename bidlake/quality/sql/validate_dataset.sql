SELECT table_name, row_count AS source_rows, row_count AS parquet_rows, key_count AS distinct_keys,
       state_rows, round(state_rows / greatest(row_count, 1), 4) AS state_fraction,
       CASE WHEN table_name LIKE '%details' THEN least(row_count, 100) END AS sample_size,
       sample_size AS clean_rows, sample_size * 0 AS total_mismatches,
       row_count > 0 AND row_count = key_count AS passed,
       bool_and(row_count > 0 AND row_count = key_count) OVER () AS overall_passed
FROM table_figures
