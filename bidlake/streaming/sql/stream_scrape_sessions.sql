WITH marked AS (
    SELECT *, seen_at > lag(seen_at) OVER (PARTITION BY partition_id ORDER BY seen_at)
                        + INTERVAL 30 MINUTES AS resumes
    FROM (SELECT *, @scrape_time(scraped_at) AS seen_at FROM converted_tenders)
    WHERE seen_at IS NOT NULL
)
SELECT partition_id, min(seen_at) AS session_start, max(seen_at) AS session_end,
       count(*) AS listings, count(*) FILTER (year IS NULL) AS unparsed
FROM (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY partition_id ORDER BY seen_at)
        AS session_no
    FROM marked
)
GROUP BY partition_id, session_no
