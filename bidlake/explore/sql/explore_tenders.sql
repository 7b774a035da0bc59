SELECT internal_id, tender_id, year, organisation_name, location, tender_title, epublished_date,
       emd_amount
FROM notices
WHERE state = 'Velmora Uplands' AND year BETWEEN 2020 AND 2025 AND product_category = 'Civil Works'
