WITH hits AS (
    SELECT needle_rank, listings, min(needle_rank) OVER (PARTITION BY padded) AS best
    FROM (
        SELECT ' ' || @normal_form(org_name) || ' ' AS padded, count(*) AS listings
        FROM converted_aoc_tenders GROUP BY ALL
    )
    JOIN needles ON contains(padded, ' ' || needle || ' ')
)
SELECT needle_rank::INT AS needle_rank, needle, state, state_code, state_type,
       needle IS DISTINCT FROM @normal_form(needle) AS dead,
       coalesce(sum(listings), 0)::BIGINT AS matching_rows,
       coalesce(sum(listings) FILTER (needle_rank = best), 0)::BIGINT AS winning_rows
FROM needles JOIN state_names ON state = state_name LEFT JOIN hits USING (needle_rank)
GROUP BY ALL
