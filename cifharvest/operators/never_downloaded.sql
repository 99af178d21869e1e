-- Found ids never stored anywhere, with attempts and the last outcome.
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
  ids AS (SELECT DISTINCT id FROM numeric_hits
          WHERE id NOT IN (SELECT id FROM ledger)
            AND id NOT IN (SELECT id FROM payloads WHERE kind = 'cif' AND status = 200)),
  last AS (SELECT id, outcome, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, response_id DESC) AS rn
           FROM payloads WHERE kind = 'cif')
SELECT i.id, (SELECT count(*) FROM payloads p WHERE p.kind = 'cif' AND p.id = i.id) AS attempts,
       (SELECT outcome FROM last l WHERE l.id = i.id AND rn = 1) AS last_outcome
FROM ids i
