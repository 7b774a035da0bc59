SELECT table_name, year_label, count(*) AS row_count, min(scraped_at) AS scraped_at_min,
       max(scraped_at) AS scraped_at_max,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS table_share
FROM kept_rows
GROUP BY table_name, year_label
