WITH RECURSIVE partners AS (
    SELECT a.winner, b.winner AS partner
    FROM wins AS a JOIN wins AS b ON a.internal_id = b.internal_id AND a.winner <> b.winner
    GROUP BY ALL HAVING count(*) >= 2
),
peeled AS (
    SELECT winner, partner, false AS settled FROM partners
    UNION ALL
    SELECT winner, partner, bool_and(stays) OVER ()
    FROM (
        SELECT *, count(*) OVER (PARTITION BY winner) >= 3
              AND count(*) OVER (PARTITION BY partner) >= 3 AS stays
        FROM peeled WHERE NOT settled
    )
    QUALIFY stays
)
FROM (SELECT winner, count(*) AS partners FROM partners GROUP BY winner)
JOIN (SELECT winner, count(*) AS core_partners FROM peeled WHERE settled GROUP BY winner)
    USING (winner)
JOIN (SELECT winner, count(*) AS joint_awards FROM wins WHERE len(winners) > 1 GROUP BY winner)
    USING (winner)
