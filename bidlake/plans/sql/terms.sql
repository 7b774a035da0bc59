-- The converted tables and the cleaned awards and notices, for the cross-check statements.
WITH spellings AS (
    SELECT translate(spelling, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        AS needle,
           state_name AS state, kind, list_pos
    FROM (
        SELECT state_name AS spelling, state_name, 0 AS kind, list_pos FROM state_names
        UNION ALL
        SELECT spelling, state_name, 1, list_pos FROM state_synonyms
        WHERE state_name IN (SELECT state_name FROM state_names)
    )
    QUALIFY row_number() OVER (PARTITION BY needle, state ORDER BY kind, list_pos) = 1
),
needles AS (
    SELECT needle, state,
           row_number() OVER (ORDER BY length(needle) DESC, kind, list_pos, needle, state)
               AS needle_rank
    FROM spellings
),
award_pages AS (
    SELECT *,
           page ->> '$."Tender Type"' AS tender_type,
           page ->> '$."Contract Date"' AS contract_date,
           page ->> '$."Contract Value"' AS contract_value_text,
           page ->> '$."Published Date"' AS published_date,
           page ->> '$."Tender Document"' AS tender_document_url,
           page ->> '$."Tender Ref. No."' AS tender_ref_no,
           page ->> '$."Organisation Name"' AS organisation_name,
           page ->> '$."Tender Description"' AS tender_description,
           page ->> '$."Number of bids received"' AS bids_text,
           page ->> '$."Name of the selected bidder(s)"' AS selected_bidders,
           page ->> '$."Address of the selected bidder(s)"' AS selected_bidder_address,
           page ->> '$."Date of Completion/Completion Period in Days"' AS period_text
    FROM (SELECT *, @json_object(details_json) AS page FROM aoc_details)
),
tender_pages AS (
    SELECT *,
           page ->> '$."Tender Reference Number"' AS tender_reference_number,
           page ->> '$."Tender Title"' AS tender_title,
           page ->> '$."Organisation Name"' AS organisation_name,
           page ->> '$."Organisation Type"' AS organisation_type,
           page ->> '$."Tender Category"' AS tender_category,
           page ->> '$."Tender Type"' AS tender_type,
           page ->> '$."Product Category"' AS product_category,
           page ->> '$."Product Sub-Category"' AS product_sub_category,
           page ->> '$."ePublished Date"' AS epublished_date,
           page ->> '$."Bid Opening Date"' AS bid_opening_date,
           page ->> '$."Bid Submission Start Date"' AS bid_submission_start_date,
           page ->> '$."Bid Submission End Date"' AS bid_submission_end_date,
           page ->> '$."Document Download Start Date"' AS doc_download_start_date,
           page ->> '$."Document Download End Date"' AS doc_download_end_date,
           page ->> '$."EMD"' AS emd_text,
           page ->> '$."Tender Fee"' AS fee_text,
           page ->> '$."Location"' AS location,
           page ->> '$."Address"' AS address,
           page ->> '$."Name"' AS contact_officer_name,
           page ->> '$."Work Description"' AS work_description,
           page ->> '$."Tender Document"' AS tender_document_url,
           concat(organisation_name, ' ', location) AS state_text
    FROM (SELECT *, @json_object(details_json) AS page FROM tender_details)
),
kept_pages AS (
    SELECT table_name, internal_id, tender_id, details_json, page
    FROM (
        SELECT 'aoc_details' AS table_name, * FROM award_pages
        UNION ALL BY NAME SELECT 'tender_details' AS table_name, * FROM tender_pages
    )
    WHERE @kept(internal_id)
),
known_captions(table_name, captions) AS (VALUES @captions),
named_states AS (
    SELECT state_text, arg_min(state, needle_rank) AS state
    FROM (
        SELECT state_text, ' ' || @normal_form(state_text) || ' ' AS padded
        FROM (
            SELECT org_name AS state_text FROM aoc_tenders
            UNION SELECT organisation_name FROM tenders
            UNION SELECT organisation_name FROM tender_rescrapes
            UNION SELECT organisation_name FROM award_pages
            UNION SELECT state_text FROM tender_pages
        )
    )
    JOIN needles ON contains(padded, ' ' || needle || ' ')
    GROUP BY state_text
),
all_aoc_tenders AS (
    SELECT internal_id, portal_type, year, sl_no, aoc_date, closing_date, title, ref_no, tender_id,
           org_name, state, detail_url, partition_id, @year_label(year) AS year_label
    FROM aoc_tenders LEFT JOIN named_states ON state_text = org_name
),
all_aoc_details AS (
    SELECT internal_id, tender_id, scraped_at, @scrape_time(scraped_at) AS scraped_at_parsed,
           year(@portal_time(published_date)) AS year, state, tender_type, contract_date,
           @amount(contract_value_text) AS contract_value, published_date, tender_document_url,
           tender_ref_no, organisation_name, tender_description,
           @count(bids_text) AS num_bids_received, selected_bidders, selected_bidder_address,
           @count(period_text) AS completion_period_days, details_json AS raw_json,
           @year_label(year) AS year_label
    FROM award_pages LEFT JOIN named_states ON state_text = organisation_name
),
all_visits AS (
    SELECT arrival_no, internal_id, tender_id, detail_url, status, organisation_name, title,
           reference_number, portal_type, serial_number,
           e_published_date, @portal_time(e_published_date) AS e_published_date_parsed,
           bid_submission_closing_date,
           @portal_time(bid_submission_closing_date) AS bid_submission_closing_date_parsed,
           tender_opening_date, @portal_time(tender_opening_date) AS tender_opening_date_parsed,
           corrigendum_url, scraped_at, year(@portal_time(bare_date)) AS year, state, partition_id,
           @year_label(year) AS year_label
    FROM (
        SELECT *, @without_offset(e_published_date) AS bare_date
        FROM (FROM tenders UNION ALL BY NAME FROM tender_rescrapes)
    )
    LEFT JOIN named_states ON state_text = organisation_name
),
all_tenders AS (SELECT * EXCLUDE (arrival_no) FROM all_visits WHERE arrival_no IS NULL),
all_tender_details AS (
    SELECT internal_id, tender_id, scraped_at, @scrape_time(scraped_at) AS scraped_at_parsed,
           year(@portal_time(epublished_date)) AS year, state, tender_reference_number,
           tender_title, organisation_name, organisation_type, tender_category, tender_type,
           product_category, product_sub_category, epublished_date, bid_opening_date,
           bid_submission_start_date, bid_submission_end_date, doc_download_start_date,
           doc_download_end_date,
           @amount(emd_text) AS emd_amount, @amount(fee_text) AS tender_fee_amount, location,
           address, contact_officer_name, work_description, tender_document_url,
           details_json AS raw_json, @year_label(year) AS year_label
    FROM tender_pages LEFT JOIN named_states USING (state_text)
),
converted_aoc_tenders AS (FROM all_aoc_tenders WHERE @kept(internal_id)),
converted_aoc_details AS (FROM all_aoc_details WHERE @kept(internal_id)),
converted_tenders AS (FROM all_tenders WHERE @kept(internal_id)),
converted_tender_details AS (FROM all_tender_details WHERE @kept(internal_id)),
all_rows AS (
    SELECT 'aoc_tenders' AS table_name, * FROM all_aoc_tenders
    UNION ALL BY NAME SELECT 'aoc_details' AS table_name, * FROM all_aoc_details
    UNION ALL BY NAME SELECT 'tenders' AS table_name, * FROM all_tenders
    UNION ALL BY NAME SELECT 'tender_details' AS table_name, * FROM all_tender_details
),
kept_rows AS (FROM all_rows WHERE @kept(internal_id)),
table_figures AS (
    SELECT table_name, count(internal_id) AS row_count, count(DISTINCT internal_id) AS key_count,
           count(state) AS state_rows, count(DISTINCT year_label) AS partition_count
    FROM (VALUES ('aoc_tenders'), ('aoc_details'), ('tenders'), ('tender_details')) AS t(table_name)
    LEFT JOIN kept_rows USING (table_name)
    GROUP BY table_name
),
newest_visits AS (
    SELECT *, count(*) OVER (PARTITION BY internal_id) AS deliveries
    FROM all_visits
    WHERE arrival_no IS NOT NULL AND @kept(internal_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY internal_id ORDER BY scraped_at DESC NULLS LAST, arrival_no DESC
    )
),
accepted_visits AS (
    SELECT * EXCLUDE (arrival_no, deliveries) FROM newest_visits AS visit
    WHERE NOT EXISTS (
        FROM converted_tenders AS stored
        WHERE stored.internal_id = visit.internal_id AND stored.scraped_at IS NOT NULL
          AND (visit.scraped_at IS NULL OR stored.scraped_at > visit.scraped_at)
    )
),
merged_tenders AS (
    FROM converted_tenders WHERE internal_id NOT IN (SELECT internal_id FROM accepted_visits)
    UNION ALL FROM accepted_visits
),
awards AS (
    SELECT *, CASE WHEN len(winners) = 1 THEN winners[1] END AS sole_winner
    FROM (
        SELECT *, nullif(tender_id, '') AS tender, @normal_form(organisation_name) AS buyer,
               CASE WHEN contract_value > 0 THEN contract_value END AS value,
               CASE WHEN num_bids_received > 0 THEN num_bids_received END AS bids,
               @sound_day(contract_date) AS contract_day,
               list_sort(list_distinct(
                   [@normal_form(piece) FOR piece IN string_split(selected_bidders, ',')]
               )) AS winners
        FROM converted_aoc_details
    )
),
wins AS (SELECT *, unnest(winners) AS winner, value / len(winners) AS money FROM awards),
notices AS (
    SELECT *, nullif(tender_id, '') AS tender, @normal_form(organisation_name) AS buyer,
           nullif(product_category, '') AS sector, @sound_time(epublished_date) AS published_at,
           @sound_time(bid_submission_end_date) AS bids_end_at
    FROM converted_tender_details
)
