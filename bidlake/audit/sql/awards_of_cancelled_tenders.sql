SELECT internal_id, tender_id, buyer, contract_day, value AS award_value, listings
FROM awards
JOIN (
    SELECT tender_id AS tender, count(*) AS listings
    FROM converted_tenders
    GROUP BY tender_id
    HAVING count(*) FILTER (@normal_form(status) = 'CANCELLED') = count(*)
) USING (tender)
