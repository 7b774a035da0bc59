WITH taken AS (FROM wins WHERE buyer IS NOT NULL AND value IS NOT NULL),
shares AS (
    SELECT buyer, sum(money) / sum(sum(money)) OVER (PARTITION BY buyer) AS share
    FROM taken GROUP BY buyer, winner
)
FROM (
    SELECT buyer, count(DISTINCT internal_id) AS awards, count(DISTINCT winner) AS winners,
           sum(money) AS total_value
    FROM taken GROUP BY buyer
)
JOIN (
    SELECT buyer, max(share) AS top_share, list_sum(max(share, 3)) AS top3_share,
           sum(share * share) AS hhi
    FROM shares GROUP BY buyer
) USING (buyer)
