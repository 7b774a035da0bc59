SELECT internal_id, tender_id, year, year_label, state, contract_value, num_bids_received,
       selected_bidders
FROM converted_aoc_details
