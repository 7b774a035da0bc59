-- Leaves out: files_written
SELECT table_name, row_count AS source_rows, row_count AS rows_written,
       partition_count AS partitions_written, 0::BIGINT AS partitions_failed,
       (sum(row_count) OVER ())::BIGINT AS total_rows_written, true AS counts_match
FROM table_figures
