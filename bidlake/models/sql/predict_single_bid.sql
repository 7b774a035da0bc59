-- Leaves out: risk
SELECT internal_id, if(md5(internal_id)[1] IN ('0', '1', '2'), 'test', 'train') AS split_name,
       bids = 1 AS single_bid
FROM awards
WHERE bids IS NOT NULL
