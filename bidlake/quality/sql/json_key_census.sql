WITH members AS (
    SELECT table_name, internal_id, generate_subscripts(json_keys(page), 1) AS place,
           unnest(json_keys(page)) AS json_key, unnest(page ->> '$.*') AS text
    FROM kept_pages
),
firsts AS (
    FROM members
    QUALIFY row_number() OVER (PARTITION BY table_name, internal_id, json_key ORDER BY place) = 1
)
SELECT table_name, json_key, list_contains(captions, json_key) AS known, count(*) AS rows_with_key,
       count(*) FILTER (text <> '') AS rows_filled, min(internal_id) AS example_id
FROM firsts JOIN known_captions USING (table_name)
GROUP BY ALL
