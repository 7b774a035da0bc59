SELECT listing.internal_id, listed_at, notices.internal_id IS NOT NULL AS matched,
       scraped_at_parsed AS detailed_at, sector
FROM (SELECT internal_id, @scrape_time(scraped_at) AS listed_at FROM converted_tenders) AS listing
LEFT JOIN notices
    ON notices.internal_id = listing.internal_id
   AND scraped_at_parsed BETWEEN listed_at AND listed_at + INTERVAL 24 HOURS
WHERE listed_at IS NOT NULL
