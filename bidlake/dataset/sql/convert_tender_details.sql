FROM converted_tender_details
