-- Structure-file request manifest: pending ids per run in batches of 1000.
WITH hits AS (
    SELECT run_id, anion, num_elements, unnest(list_filter(regexp_split_to_array(regexp_extract(body, '<(?:[A-Za-z_][\w.\-]*:)?idnums(?:\s[^>]*?)?(?:/>|>([^<]*))', 1), '[\s\x{0B}\x{85}\p{Z}]+'), lambda x: x <> '')) AS id
    FROM search_responses WHERE status = 200 AND content_type IS NOT NULL AND contains(content_type, 'application/xml') AND body IS NOT NULL),
  numeric_hits AS (SELECT * FROM hits WHERE regexp_full_match(id, '[0-9]+')),
  ledger AS (
    SELECT id, min(logged_at) AS first_logged_at FROM (
      SELECT trim(line, ' ' || chr(9) || chr(13)) AS id, logged_at FROM ledger_lines) WHERE id <> '' GROUP BY id),
  found AS (
    SELECT DISTINCT h.run_id, h.id, r.started_at
    FROM numeric_hits h JOIN harvest_runs r ON r.run_id = h.run_id AND r.mode = 'normal'),
  pending AS (
    SELECT f.run_id, f.id FROM found f
    WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.id = f.id AND l.first_logged_at < f.started_at)),
  ranked AS (SELECT run_id, id, row_number() OVER (PARTITION BY run_id ORDER BY length(id), id) - 1 AS rk FROM pending)
SELECT run_id, CAST(rk // 1000 AS INTEGER) AS batch_no, CAST(rk % 1000 AS INTEGER) AS pos, id FROM ranked
