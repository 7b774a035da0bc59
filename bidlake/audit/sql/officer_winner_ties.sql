WITH ties AS (
    SELECT DISTINCT notices.buyer, @normal_form(contact_officer_name) AS officer, tender, winner
    FROM notices JOIN wins USING (tender)
    WHERE notices.buyer IS NOT NULL AND officer IS NOT NULL
),
leaders AS (
    SELECT buyer, officer, winner AS top_winner, count(*) AS top_tenders
    FROM ties GROUP BY buyer, officer, winner
    QUALIFY row_number() OVER (PARTITION BY buyer, officer ORDER BY top_tenders DESC, winner) = 1
)
SELECT buyer, officer, count(DISTINCT tender) AS awarded_tenders, count(DISTINCT winner) AS winners,
       top_winner, top_tenders, top_tenders / count(DISTINCT tender) AS top_share
FROM ties JOIN leaders USING (buyer, officer)
GROUP BY buyer, officer, top_winner, top_tenders
