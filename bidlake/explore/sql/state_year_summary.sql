SELECT year_label, state, count(*) AS awards, count(value) AS valued_awards,
       sum(value) AS total_value, max(value) AS max_value, avg(bids) AS mean_bids,
       count(*) FILTER (bids = 1) AS single_bid_awards
FROM awards
GROUP BY ALL
