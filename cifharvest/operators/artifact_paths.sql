-- Folder-relative path of every artifact a run requests.
WITH payloads AS (
    SELECT DISTINCT response_id, run_id, id, kind, status, received_at, CASE WHEN status IS NULL THEN 'network_error' WHEN status = 200 THEN 'ok'
         WHEN kind = 'cif' AND status = 403 AND contains(CAST(content AS VARCHAR), 'Cif download limit exceeded')
         THEN 'quota_exceeded' ELSE 'http_error' END AS outcome
    FROM payload_responses),
  quota_runs AS (SELECT DISTINCT run_id FROM payloads WHERE outcome = 'quota_exceeded'),
  hits AS (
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
  sampling AS (SELECT run_id, started_at FROM harvest_runs WHERE mode = 'test' AND len(test_ids) = 0),
  sample_candidates AS (
    SELECT DISTINCT s.run_id, l.id FROM sampling s
    JOIN (SELECT trim(line, ' ' || chr(9) || chr(13)) AS id, logged_at FROM ledger_lines) l ON l.logged_at < s.started_at
    WHERE l.id <> ''),
  sample AS (
    SELECT * FROM (
      SELECT run_id, id, row_number() OVER (PARTITION BY run_id ORDER BY length(id), id) AS rank
      FROM sample_candidates) WHERE rank <= 5),
  test_driving AS (
    SELECT DISTINCT run_id, unnest(test_ids) AS id FROM harvest_runs WHERE mode = 'test' AND len(test_ids) > 0
    UNION SELECT run_id, id FROM sample),
  kinds AS (
    SELECT run_id, 'image' AS kind FROM harvest_runs WHERE download_ppimg
    UNION ALL SELECT run_id, 'xy' FROM harvest_runs WHERE get_xy_export),
  driving AS (
    SELECT run_id, id FROM pending WHERE run_id NOT IN (SELECT run_id FROM quota_runs)
    UNION SELECT run_id, id FROM test_driving WHERE run_id NOT IN (SELECT run_id FROM quota_runs)),
  requests AS (SELECT k.run_id, k.kind, d.id FROM kinds k JOIN driving d ON d.run_id = k.run_id),
  folders AS (
    SELECT run_id, array_to_string(anions, '_') || '_elements_'
           || array_to_string(list_transform(num_elements, lambda x: CAST(x AS VARCHAR)), '_') AS folder
    FROM harvest_runs),
  arts AS (SELECT run_id, id, 'cif' AS kind FROM pending UNION ALL SELECT run_id, id, kind FROM requests)
SELECT a.run_id, a.id, a.kind,
       CASE a.kind WHEN 'cif' THEN f.folder || '/cifs/' || a.id || '.cif'
                   WHEN 'image' THEN f.folder || '/images/' || regexp_replace(a.id, '^0+([0-9])', '\1') || '_powder_pattern.jpg'
                   ELSE f.folder || '/xy_exports/' || regexp_replace(a.id, '^0+([0-9])', '\1') || '_xy_export.csv' END AS path
FROM arts a JOIN folders f ON f.run_id = a.run_id
