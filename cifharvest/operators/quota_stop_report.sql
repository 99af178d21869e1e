-- Runs stopped by the quota: when, what was stored before, what was never asked.
WITH payloads AS (
    SELECT DISTINCT response_id, run_id, id, kind, status, received_at, CASE WHEN status IS NULL THEN 'network_error' WHEN status = 200 THEN 'ok'
         WHEN kind = 'cif' AND status = 403 AND contains(CAST(content AS VARCHAR), 'Cif download limit exceeded')
         THEN 'quota_exceeded' ELSE 'http_error' END AS outcome
    FROM payload_responses),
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
  q AS (SELECT run_id, min(received_at) AS first_quota_at, count(*) AS quota_responses
        FROM payloads WHERE outcome = 'quota_exceeded' GROUP BY run_id)
SELECT q.run_id, q.first_quota_at, q.quota_responses,
       (SELECT count(DISTINCT p.id) FROM payloads p WHERE p.run_id = q.run_id AND p.kind = 'cif'
          AND p.status = 200 AND p.received_at < q.first_quota_at) AS cif_ok_before,
       (SELECT count(*) FROM pending d WHERE d.run_id = q.run_id AND NOT EXISTS (
          SELECT 1 FROM payloads p WHERE p.run_id = d.run_id AND p.id = d.id AND p.kind = 'cif')) AS not_requested
FROM q
