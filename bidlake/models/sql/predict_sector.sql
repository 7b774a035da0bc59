-- Leaves out: predicted_sector
SELECT table_name, internal_id,
       CASE WHEN sector IS NULL THEN 'unlabelled'
            WHEN md5(internal_id)[1] IN ('0', '1', '2') THEN 'test' ELSE 'train' END AS split_name,
       sector
FROM (
    SELECT *, nullif(product_category, '') AS sector,
           coalesce(tender_title, tender_description) AS text
    FROM kept_rows
)
WHERE @normal_form(text) IS NOT NULL
