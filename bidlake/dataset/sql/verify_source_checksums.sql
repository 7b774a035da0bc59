WITH listed AS (
    SELECT words[2] AS file_name, arg_max(words[1], line_no) AS expected_sha256
    FROM (SELECT line_no, regexp_extract_all(line_text, '[^\s\x0B]+') AS words FROM checksum_lines)
    WHERE len(words) >= 2
    GROUP BY ALL
),
verdicts AS (
    SELECT file_name, expected_sha256, sha256(content) AS actual_sha256,
           octet_length(content) AS size_bytes,
           CASE WHEN content IS NULL THEN 'missing'
                WHEN actual_sha256 = expected_sha256 THEN 'ok' ELSE 'mismatch' END AS status
    FROM listed LEFT JOIN export_files USING (file_name)
)
SELECT *, bool_and(status <> 'mismatch') OVER () AS gate_passed FROM verdicts
