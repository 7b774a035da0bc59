SELECT listing.state, portal_type, count(*) AS listings, count(awards.internal_id) AS with_detail,
       count(value) AS valued, sum(value) AS total_value
FROM converted_aoc_tenders AS listing LEFT JOIN awards ON awards.internal_id = listing.internal_id
GROUP BY ALL
