SELECT table_name, internal_id, tender_id,
       CASE WHEN NOT regexp_matches(coalesce(details_json, ''), '[^\s\x0B]') THEN 'missing'
            WHEN NOT json_valid(details_json) THEN 'malformed'
            WHEN page IS NULL THEN 'not_object'
            WHEN list_count([page ->> ('$."' || caption || '"') FOR caption IN captions]) = 0
                THEN 'no_known_field' END AS reason,
       strlen(details_json) AS json_bytes
FROM kept_pages JOIN known_captions USING (table_name)
WHERE reason IS NOT NULL
