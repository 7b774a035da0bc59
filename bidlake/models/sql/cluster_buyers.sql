-- Leaves out: cluster_id
SELECT buyer, count(*) AS awards, avg((bids = 1)::INT) AS single_bid_share,
       avg((month(contract_day) = 3)::INT) AS march_share,
       list_max(map_values(histogram(sole_winner))) / count(*) AS top_winner_share
FROM awards
WHERE buyer IS NOT NULL AND bids IS NOT NULL AND contract_day IS NOT NULL
    AND sole_winner IS NOT NULL
GROUP BY buyer
HAVING count(*) >= 5
