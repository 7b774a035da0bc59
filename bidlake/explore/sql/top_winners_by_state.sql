SELECT state,
       (row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, winner))::INT AS winner_rank,
       winner, count(*) AS awards, count(DISTINCT buyer) AS buyers, sum(money) AS total_value
FROM wins
GROUP BY state, winner
QUALIFY winner_rank <= 10
