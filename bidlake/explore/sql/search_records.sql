FROM (
    SELECT table_name, internal_id, tender_id, year_label, state,
           coalesce(title, tender_description, work_description) AS searched_text
    FROM kept_rows
)
WHERE contains(' ' || @normal_form(searched_text) || ' ', ' PUMP HOUSE ')
