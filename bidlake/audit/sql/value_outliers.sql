SELECT internal_id, buyer, value AS award_value, contract_value_text AS raw_value, buyer_awards,
       buyer_median, value / buyer_median AS ratio,
       CASE WHEN value > 50 * buyer_median THEN 'high'
            WHEN value * 50 < buyer_median THEN 'low' END AS direction
FROM awards
JOIN award_pages USING (internal_id)
JOIN (
    SELECT buyer, count(*) AS buyer_awards,
           list(value ORDER BY value)[(count(*) + 1) // 2] AS buyer_median
    FROM awards WHERE value IS NOT NULL GROUP BY buyer
) USING (buyer)
WHERE buyer_awards >= 10 AND direction IS NOT NULL
