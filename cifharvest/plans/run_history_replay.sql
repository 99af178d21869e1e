-- Pending ids per normal run against a ledger grown by replaying earlier normal runs.
WITH hits AS (
    SELECT run_id, anion, num_elements, unnest(list_filter(regexp_split_to_array(regexp_extract(body, '<(?:[A-Za-z_][\w.\-]*:)?idnums(?:\s[^>]*?)?(?:/>|>([^<]*))', 1), '[\s\x{0B}\x{85}\p{Z}]+'), lambda x: x <> '')) AS id
    FROM search_responses WHERE status = 200 AND content_type IS NOT NULL AND contains(content_type, 'application/xml') AND body IS NOT NULL),
  numeric_hits AS (SELECT * FROM hits WHERE regexp_full_match(id, '[0-9]+')),
  found AS (SELECT DISTINCT h.run_id, h.id, r.started_at
            FROM numeric_hits h JOIN harvest_runs r ON r.run_id = h.run_id AND r.mode = 'normal'),
  carried AS (SELECT DISTINCT trim(line, ' ' || chr(9) || chr(13)) AS id FROM ledger_lines WHERE run_id IS NULL),
  replayed AS (SELECT p.id, r.started_at FROM payload_responses p JOIN harvest_runs r ON r.run_id = p.run_id
               WHERE r.mode = 'normal' AND p.kind = 'cif' AND p.status = 200)
SELECT f.run_id, f.id FROM found f
WHERE f.id NOT IN (SELECT id FROM carried WHERE id <> '')
  AND NOT EXISTS (SELECT 1 FROM replayed x WHERE x.id = f.id AND x.started_at < f.started_at)
