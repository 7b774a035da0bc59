SELECT 'csv' AS file_format, * FROM aoc_tenders
UNION ALL
SELECT 'jsonl', * FROM aoc_tenders
