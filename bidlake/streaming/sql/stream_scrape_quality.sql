SELECT date_trunc('hour', scraped_at_parsed) AS hour_start, count(*) AS pages,
       count(*) FILTER (@json_object(raw_json) IS NULL) AS bad_json,
       count(*) FILTER (year IS NULL) AS unparsed, count(state) AS with_state,
       count(state) / count(*) AS state_fraction
FROM notices
GROUP BY ALL
