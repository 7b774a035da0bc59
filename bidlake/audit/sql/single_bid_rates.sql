SELECT buyer, count(*) AS awards, count(*) FILTER (bids = 1) AS single_bid_awards,
       single_bid_awards / count(*) AS single_bid_rate,
       sum(value) FILTER (bids = 1) AS single_bid_value,
       sum(single_bid_awards) OVER () / sum(count(*)) OVER () AS overall_rate,
       rank() OVER (ORDER BY single_bid_awards DESC) AS buyer_rank
FROM awards
WHERE buyer IS NOT NULL AND bids IS NOT NULL
GROUP BY buyer
