SELECT table_name, internal_id, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
       list_sort(list(DISTINCT year_label)) AS year_labels,
       count(DISTINCT year_label) > 1 AS crosses_partitions
FROM (SELECT *, count(*) AS copies FROM kept_rows GROUP BY ALL)
GROUP BY table_name, internal_id
HAVING row_count > 1
