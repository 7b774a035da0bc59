WITH times AS (
    SELECT *, @sound_time(bid_submission_start_date) AS bids_start_at,
           @sound_time(bid_opening_date) AS opened_at
    FROM notices
),
deadlines AS (SELECT tender, min(bids_end_at::DATE) AS bids_end_day FROM notices GROUP BY tender),
checks(rule_name, internal_id, tender_id, happened, not_before) AS (
    SELECT 'starts_before_published', internal_id, tender_id, bids_start_at, published_at FROM times
    UNION ALL
    SELECT 'ends_before_start', internal_id, tender_id, bids_end_at, bids_start_at FROM times
    UNION ALL
    SELECT 'opened_before_end', internal_id, tender_id, opened_at, bids_end_at FROM times
    UNION ALL
    SELECT 'awarded_before_end', internal_id, tender_id, contract_day, bids_end_day
    FROM awards JOIN deadlines USING (tender)
)
SELECT rule_name, internal_id, tender_id, date_diff('minute', happened, not_before) AS minutes_early
FROM checks
WHERE happened < not_before
