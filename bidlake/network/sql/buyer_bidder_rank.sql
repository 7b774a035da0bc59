WITH RECURSIVE dealings AS (
    SELECT 'buyer:' || buyer AS a, 'winner:' || winner AS b, count(*) AS weight
    FROM wins WHERE buyer IS NOT NULL GROUP BY ALL
),
arcs AS (FROM dealings UNION ALL SELECT b, a, weight FROM dealings),
nodes AS (
    SELECT a AS node, count(*) AS degree, sum(weight) AS total, count(*) OVER () AS n
    FROM arcs GROUP BY a
),
scores AS (
    SELECT 0 AS step, node, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, b, 0.15 / n + 0.85 * sum(score * weight / total)
    FROM scores JOIN nodes USING (node) JOIN arcs ON a = node
    WHERE step < 10
    GROUP BY step, b, n
)
SELECT split_part(node, ':', 1) AS node_kind, split_part(node, ':', 2) AS node_name, degree, score
FROM scores JOIN nodes USING (node)
WHERE step = 10
