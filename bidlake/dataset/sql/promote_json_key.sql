SELECT internal_id, year_label, contract_value, @amount(estimate) AS estimated_value, remarks
FROM converted_aoc_details
JOIN (
    SELECT internal_id, page ->> '$."Estimated Value (Rs.)"' AS estimate,
           page ->> '$.Remarks' AS remarks
    FROM award_pages
) USING (internal_id)
