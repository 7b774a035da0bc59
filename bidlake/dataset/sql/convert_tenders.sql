FROM converted_tenders
