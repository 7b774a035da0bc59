-- Leaves out: the number and size of the files, and the verdicts on them
SELECT count(DISTINCT table_name) AS table_count,
       count(DISTINCT (table_name, year_label)) AS partition_count
FROM kept_rows
