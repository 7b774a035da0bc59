WITH seen AS (
    SELECT internal_id, arrival_no, @scrape_time(scraped_at) AS seen_at,
           @normal_form(status) AS status, @sound_time(bid_submission_closing_date) AS closes_at
    FROM all_visits WHERE @kept(internal_id)
),
counted AS (
    FROM seen WHERE seen_at IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY internal_id, seen_at
        ORDER BY arrival_no DESC NULLS LAST, status DESC NULLS LAST, closes_at DESC NULLS LAST
    )
),
versions AS (
    SELECT internal_id, status, closes_at, min(seen_at) AS valid_from, count(*) AS visits
    FROM (
        SELECT *, row_number() OVER (PARTITION BY internal_id ORDER BY seen_at)
                - row_number() OVER (PARTITION BY internal_id, status, closes_at ORDER BY seen_at)
                    AS run
        FROM counted
    )
    GROUP BY internal_id, status, closes_at, run
)
SELECT internal_id, (row_number() OVER in_order)::INT AS version_no, status, closes_at, valid_from,
       lead(valid_from) OVER in_order AS valid_to, visits,
       date_diff('minute', lag(closes_at) OVER in_order, closes_at) AS deadline_shift_minutes
FROM versions
WINDOW in_order AS (PARTITION BY internal_id ORDER BY valid_from)
