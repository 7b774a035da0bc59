WITH numbers AS (
    SELECT table_name, year_label,
           [internal_id, tender_id, scraped_at, state, raw_json] AS cells,
           [coalesce(cell, '<null>') FOR cell IN cells] AS parts,
           ('0x' || md5(array_to_string(parts, '|'))[:15])::BIGINT AS number
    FROM kept_rows WHERE table_name IN ('aoc_details', 'tender_details')
)
SELECT table_name, year_label, count(*) AS row_count, sum(number)::VARCHAR AS hash_sum,
       bit_xor(number) AS hash_xor
FROM numbers
GROUP BY ALL
