SELECT tender_id,
       count(*) FILTER (table_name = 'tenders') AS tender_listings,
       count(*) FILTER (table_name = 'tender_details') AS notices,
       count(*) FILTER (table_name = 'aoc_tenders') AS award_listings,
       count(*) FILTER (table_name = 'aoc_details') AS awards,
       min(coalesce(@sound_day(e_published_date), @sound_day(epublished_date))) AS first_published,
       min(@sound_day(contract_date)) AS first_contract,
       max(@sound_day(contract_date)) AS last_contract,
       sum(contract_value) FILTER (contract_value > 0) AS total_value,
       (first_contract - first_published)::INT AS days_to_award
FROM kept_rows
WHERE tender_id <> ''
GROUP BY tender_id
