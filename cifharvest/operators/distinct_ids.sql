-- Distinct found ids of each normal run with their occurrence counts.
WITH hits AS (
    SELECT run_id, anion, num_elements, unnest(list_filter(regexp_split_to_array(regexp_extract(body, '<(?:[A-Za-z_][\w.\-]*:)?idnums(?:\s[^>]*?)?(?:/>|>([^<]*))', 1), '[\s\x{0B}\x{85}\p{Z}]+'), lambda x: x <> '')) AS id
    FROM search_responses WHERE status = 200 AND content_type IS NOT NULL AND contains(content_type, 'application/xml') AND body IS NOT NULL),
  numeric_hits AS (SELECT * FROM hits WHERE regexp_full_match(id, '[0-9]+'))
SELECT h.run_id, h.id, count(*) AS n_hits
FROM numeric_hits h JOIN harvest_runs r ON r.run_id = h.run_id AND r.mode = 'normal'
GROUP BY h.run_id, h.id
