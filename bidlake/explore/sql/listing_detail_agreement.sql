WITH sides AS (
    SELECT if(table_name LIKE 'aoc%', 'award', 'tender') AS record_kind,
           table_name LIKE '%details' AS is_page, internal_id, year_label, state
    FROM kept_rows
)
SELECT record_kind, coalesce(listing.year_label, 'absent') AS listing_label,
       coalesce(page.year_label, 'absent') AS detail_label, count(*) AS pairs,
       count(*) FILTER (listing.state = page.state) AS same_state,
       count(*) FILTER (listing.state <> page.state) AS conflicting_state,
       count(listing.state) FILTER (page.state IS NULL) AS listing_state_only,
       count(page.state) FILTER (listing.state IS NULL) AS detail_state_only
FROM (FROM sides WHERE NOT is_page) AS listing
FULL JOIN (FROM sides WHERE is_page) AS page USING (record_kind, internal_id)
GROUP BY ALL
