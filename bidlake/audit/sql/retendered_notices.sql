WITH calls AS (
    SELECT @normal_form(organisation_name) AS buyer, @normal_form(title) AS title_key, tender_id,
           min(@sound_day(e_published_date)) AS published_day
    FROM converted_tenders WHERE tender_id <> '' GROUP BY ALL
)
SELECT *, lag(tender_id) OVER in_order AS previous_tender_id,
       (published_day - lag(published_day) OVER in_order)::INT AS gap_days,
       row_number() OVER in_order AS call_no
FROM calls
WHERE buyer IS NOT NULL AND title_key IS NOT NULL AND published_day IS NOT NULL
WINDOW in_order AS (PARTITION BY buyer, title_key ORDER BY published_day, tender_id)
QUALIFY gap_days BETWEEN 0 AND 365
