SELECT min(internal_id) AS first_id, tender AS tender_id, contract_day, value AS award_value,
       winners, count(*) AS copies, value * (count(*) - 1) AS excess_value
FROM awards
WHERE tender IS NOT NULL AND contract_day IS NOT NULL AND value IS NOT NULL AND len(winners) > 0
GROUP BY tender, contract_day, value, winners
HAVING count(*) > 1
