WITH texts AS (
    SELECT table_name, column_name, text, @without_offset(text) AS bare
    FROM kept_rows UNPIVOT (
        text FOR column_name IN (
            e_published_date, bid_submission_closing_date, tender_opening_date, published_date,
            epublished_date, scraped_at
        )
    )
    WHERE (table_name, column_name) <> ('tenders', 'scraped_at')
),
read AS (
    SELECT *, if(column_name = 'scraped_at', @scrape_time(text), @portal_time(text)) AS as_written,
           if(column_name = 'scraped_at', @scrape_time(bare), @portal_time(bare)) AS as_bare
    FROM texts
)
SELECT table_name, column_name,
       regexp_replace(regexp_replace(text, '[A-Za-z]+', 'a', 'g'), '[0-9]', '9', 'g') AS shape,
       count(*) AS row_count, count(as_bare) AS offset_only_rows, min(text) AS example
FROM read
WHERE as_written IS NULL
GROUP BY ALL
