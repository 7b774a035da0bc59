FROM merged_tenders
