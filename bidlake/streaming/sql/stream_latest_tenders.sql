SELECT internal_id, arrival_no, scraped_at, status, bid_submission_closing_date, year_label, state,
       deliveries
FROM newest_visits
