WITH names AS (
    SELECT winner, count(*) AS awards, list_distinct(list(buyer)) AS buyers
    FROM wins WHERE length(winner) >= 8 GROUP BY winner
)
SELECT a.winner AS name_a, b.winner AS name_b, a.awards AS awards_a, b.awards AS awards_b,
       len(list_intersect(a.buyers, b.buyers)) AS shared_buyers
FROM names AS a JOIN names AS b ON a.winner < b.winner
WHERE CASE WHEN abs(length(a.winner) - length(b.winner)) <= 1
           THEN levenshtein(a.winner, b.winner) = 1 END
