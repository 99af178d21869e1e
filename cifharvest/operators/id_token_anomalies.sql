-- Odd tokens of accepted pages: non-digit tokens and digit tokens that are no catalogue id.
WITH t AS (SELECT response_id, unnest(list_filter(regexp_split_to_array(regexp_extract(body, '<(?:[A-Za-z_][\w.\-]*:)?idnums(?:\s[^>]*?)?(?:/>|>([^<]*))', 1), '[\s\x{0B}\x{85}\p{Z}]+'), lambda x: x <> '')) AS token FROM search_responses WHERE status = 200 AND content_type IS NOT NULL AND contains(content_type, 'application/xml') AND body IS NOT NULL),
  k AS (SELECT token, CASE WHEN regexp_full_match(token, '[0-9]+') THEN 'unknown_id' ELSE 'non_digit' END AS kind,
               count(*) AS occurrences, count(DISTINCT response_id) AS responses FROM t GROUP BY token)
SELECT token, kind, occurrences, responses FROM k
WHERE kind = 'non_digit' OR token NOT IN (SELECT id FROM catalog_entries)
