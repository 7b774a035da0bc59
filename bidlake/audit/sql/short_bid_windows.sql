WITH windows AS (
    SELECT internal_id, tender_id, buyer, state,
           date_diff('minute', published_at, bids_end_at) AS window_minutes
    FROM notices WHERE window_minutes >= 0
)
FROM windows
LEFT JOIN (
    SELECT buyer,
           list(window_minutes ORDER BY window_minutes)[(count(*) + 1) // 2] AS buyer_median_minutes
    FROM windows GROUP BY buyer
) USING (buyer)
WHERE window_minutes < 10080
