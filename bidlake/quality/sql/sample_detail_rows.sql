SELECT table_name, (row_number() OVER drawn)::INT AS sample_rank, internal_id, year_label, raw_json
FROM kept_rows
WHERE table_name IN ('aoc_details', 'tender_details')
WINDOW drawn AS (PARTITION BY table_name ORDER BY md5('42|' || internal_id), internal_id)
QUALIFY sample_rank <= 100
