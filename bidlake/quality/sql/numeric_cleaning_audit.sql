WITH texts AS (
    SELECT internal_id, 'contract_value' AS column_name, contract_value_text AS text
        FROM award_pages
    UNION ALL SELECT internal_id, 'num_bids_received', bids_text FROM award_pages
    UNION ALL SELECT internal_id, 'completion_period_days', period_text FROM award_pages
    UNION ALL SELECT internal_id, 'emd_amount', emd_text FROM tender_pages
    UNION ALL SELECT internal_id, 'tender_fee_amount', fee_text FROM tender_pages
),
numbers AS (
    SELECT *, column_name IN ('num_bids_received', 'completion_period_days') AS is_count,
           CASE WHEN is_count THEN @count(text) ELSE @amount(text) END AS number,
           CASE WHEN is_count
                THEN regexp_full_match(text, '-?[0-9]+') AND try_cast(text AS INTEGER) IS NOT NULL
                ELSE regexp_full_match(text, '-?[0-9]+([.][0-9]+)?') END AS plain
    FROM texts WHERE text IS NOT NULL AND @kept(internal_id)
)
SELECT column_name,
       regexp_replace(regexp_replace(text, '[A-Za-z]+', 'a', 'g'), '[0-9]+', '9', 'g') AS shape,
       count(*) AS row_count, count(*) FILTER (plain) AS plain_rows, count(number) AS cleaned_rows,
       min(number) AS min_value, max(number) AS max_value
FROM numbers
GROUP BY ALL
