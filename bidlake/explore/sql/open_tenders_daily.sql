WITH spans AS (
    SELECT portal_type, @sound_day(e_published_date) AS first_day,
           @sound_day(bid_submission_closing_date) AS last_day
    FROM converted_tenders
)
SELECT portal_type, open_day, count(*) AS open_tenders,
       count(*) FILTER (open_day = first_day) AS newly_published,
       count(*) FILTER (open_day = last_day) AS closing
FROM (SELECT *, first_day + unnest(range(last_day - first_day + 1))::INT AS open_day FROM spans)
GROUP BY ALL
