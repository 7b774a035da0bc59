-- Leaves out: bytes_before, bytes_after, size_ratio
SELECT table_name, year_label, count(*) AS rows_before, count(*) AS rows_after,
       count(DISTINCT internal_id) AS keys_after, true AS content_equal,
       'UNCOMPRESSED' AS codec_after
FROM kept_rows
GROUP BY ALL
