-- Leaves out: expected_value
SELECT internal_id, if(md5(internal_id)[1] IN ('0', '1', '2'), 'test', 'train') AS split_name,
       value AS award_value
FROM awards
WHERE value IS NOT NULL
