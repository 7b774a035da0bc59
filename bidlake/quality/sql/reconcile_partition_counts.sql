SELECT table_name, year_label, count(*) AS raw_rows,
       count(*) FILTER (internal_id IS NULL) AS null_keys,
       count(*) FILTER (internal_id = 'test_id_1') AS test_rows,
       count(*) FILTER (@kept(internal_id)) AS written_rows, true AS balanced
FROM all_rows
GROUP BY ALL
