WITH listed AS (
    SELECT words[2] AS file_name, arg_max(words[1], line_no) AS expected
    FROM (SELECT line_no, regexp_extract_all(line_text, '[^\s\x0B]+') AS words FROM checksum_lines)
    WHERE len(words) >= 2
    GROUP BY ALL
),
files AS (
    SELECT *, coalesce(sha256(content) <> expected, false) AS rejected
    FROM export_files LEFT JOIN listed USING (file_name)
),
lines AS (
    SELECT file_name, generate_subscripts(texts, 1) AS line_no, unnest(texts) AS text
    FROM (SELECT *, string_split(decode(content), chr(10)) AS texts FROM files WHERE NOT rejected)
),
parsed AS (
    SELECT *, page ->> 'internal_id' AS internal_id, page ->> 'title' AS title,
           page ->> 'e_published_date' AS published, page ->> 'organisation_name' AS buyer,
           CASE WHEN page IS NULL THEN 'malformed'
                WHEN @kept(internal_id) THEN 'loaded' ELSE 'excluded' END AS outcome
    FROM (SELECT *, @json_object(text) AS page FROM lines WHERE regexp_matches(text, '[^\s\x0B]'))
),
loaded AS (
    SELECT *, @without_offset(published) AS bare_date, year(@portal_time(bare_date)) AS year
    FROM parsed WHERE outcome = 'loaded'
)
SELECT file_name, line_no, outcome, internal_id, title, @year_label(year) AS year_label,
       (
           SELECT arg_min(state, needle_rank) FROM needles
           WHERE contains(' ' || @normal_form(buyer) || ' ', ' ' || needle || ' ')
       ) AS state
FROM loaded
UNION ALL BY NAME SELECT file_name, line_no, outcome FROM parsed WHERE outcome <> 'loaded'
UNION ALL BY NAME SELECT file_name, 0 AS line_no, 'rejected' AS outcome FROM files WHERE rejected
