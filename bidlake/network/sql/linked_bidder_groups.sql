WITH RECURSIVE uses AS (
    SELECT DISTINCT sole_winner AS winner, @normal_form(selected_bidder_address) AS address
    FROM awards WHERE sole_winner IS NOT NULL AND length(address) >= 10
),
links AS (SELECT DISTINCT a.winner, b.winner AS other FROM uses a JOIN uses b USING (address)),
reach AS (
    FROM links
    UNION
    SELECT reach.winner, links.other FROM reach JOIN links ON links.winner = reach.other
)
SELECT winner, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, awards,
       (sum(awards) OVER (PARTITION BY group_id))::BIGINT AS group_awards
FROM (SELECT winner, min(other) AS group_id FROM reach GROUP BY winner)
JOIN (SELECT sole_winner AS winner, count(*) AS awards FROM awards GROUP BY ALL) USING (winner)
QUALIFY group_size > 1
