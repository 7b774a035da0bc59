WITH backlog AS (
    SELECT 'aoc_backlog' AS table_name, CAST(page_no AS VARCHAR) AS internal_id,
           @normal_form(organisation) AS buyer, @sound_day(signed) AS contract_day,
           list_distinct([@normal_form(piece) FOR piece IN string_split(bidders, ',')]) AS winners,
           CASE WHEN len(winners) = 1 THEN winners[1] END AS sole_winner
    FROM (
        SELECT page_no, page ->> '$."Organisation Name"' AS organisation,
               page ->> '$."Contract Date"' AS signed,
               page ->> '$."Name of the selected bidder(s)"' AS bidders
        FROM (SELECT page_no, @json_object(details_json) AS page FROM aoc_backlog)
    )
),
handovers AS (
    SELECT buyer, sole_winner AS taker, count(*) OVER (PARTITION BY buyer) AS n,
           count(*) OVER (PARTITION BY buyer, sole_winner) AS wins,
           lag(sole_winner) OVER (PARTITION BY buyer ORDER BY contract_day, internal_id, table_name)
               AS giver
    FROM (SELECT 'aoc_details' AS table_name, * FROM awards UNION ALL BY NAME FROM backlog)
    WHERE buyer IS NOT NULL AND contract_day IS NOT NULL AND sole_winner IS NOT NULL
),
turns AS (SELECT buyer, giver, taker, n, wins, count(*) AS times FROM handovers GROUP BY ALL),
pairs AS (
    SELECT forth.buyer, forth.giver AS firm_a, forth.taker AS firm_b, forth.times AS a_to_b,
           back.times AS b_to_a, forth.n AS total, back.wins AS a, forth.wins AS b,
           a_to_b + b_to_a AS seen, 2 * a * b / total AS mean,
           (2 * a * b * (a + b - 2) + 4 * a * b * (a - 1) * (b - 1)) / (total * (total - 1))
               + mean - mean * mean AS variance
    FROM turns AS forth
    JOIN turns AS back
        ON back.buyer = forth.buyer AND back.giver = forth.taker AND back.taker = forth.giver
    WHERE forth.giver < forth.taker AND forth.times >= 2 AND back.times >= 2
)
SELECT buyer, firm_a, firm_b, a_to_b, b_to_a, seen / (total - 1) AS handover_share,
       total AS buyer_awards, a AS awards_a, b AS awards_b, mean AS expected_handovers,
       sign(seen - mean) * sqrt(abs(2 * (seen * ln(seen / mean) - seen + mean)) * mean / variance)
           AS score,
       score >= 4 AS flagged
FROM pairs
