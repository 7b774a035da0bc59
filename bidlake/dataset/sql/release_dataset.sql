SELECT table_name, row_count, partition_count, row_count - key_count AS surplus_rows,
       row_count > 0 AND surplus_rows = 0 AS passed,
       CASE WHEN passed THEN partition_count ELSE 0 END AS released_partitions,
       CASE WHEN passed THEN row_count ELSE 0 END AS released_rows
FROM table_figures
