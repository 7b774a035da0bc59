SELECT DISTINCT internal_id, portal_type, year, aoc_date, closing_date, title, ref_no, tender_id,
       org_name
FROM converted_aoc_tenders
