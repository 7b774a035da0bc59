SELECT awards.internal_id, notices.internal_id AS notice_id,
       (contract_day - published_at::DATE)::INT AS days_since_notice, emd_amount,
       value AS award_value, emd_amount / value AS emd_ratio
FROM awards
LEFT JOIN notices
    ON notices.buyer = awards.buyer AND published_at::DATE <= contract_day
   AND @normal_form(tender_reference_number) = @normal_form(tender_ref_no)
QUALIFY 1 = row_number() OVER (
    PARTITION BY awards.internal_id ORDER BY published_at DESC, notices.internal_id DESC
)
