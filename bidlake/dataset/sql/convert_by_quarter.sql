WITH texts AS (
    SELECT *, coalesce(published_date, epublished_date, @without_offset(e_published_date)) AS text
    FROM kept_rows WHERE table_name <> 'aoc_tenders'
)
SELECT table_name, year_label || coalesce('-q' || quarter(published), '') AS period_label,
       count(*) AS row_count, min(published) AS first_published, max(published) AS last_published
FROM (SELECT *, @sound_time(text) AS published FROM texts)
GROUP BY ALL
