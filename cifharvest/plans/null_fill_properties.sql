-- Driving ids of runs that got no property row at all, with null properties.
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
  prop_lines AS (
    SELECT chunk_id, run_id, ids,
           list_filter(string_split_regex(body, '\r?\n'), lambda x: NOT regexp_full_match(x, ' *')) AS lines
    FROM property_responses WHERE status = 200 AND body IS NOT NULL),
  prop_chunks AS (
    SELECT chunk_id, run_id, ids, string_split(lines[1], chr(9)) AS header,
           CASE WHEN len(lines) > 1 THEN lines[2:] ELSE [] END AS data
    FROM prop_lines),
  prop_rows AS (
    SELECT chunk_id, run_id, ids, header, unnest(range(len(data))) AS line_no, unnest(data) AS line
    FROM prop_chunks),
  prop_fields AS (
    SELECT chunk_id, run_id, ids, CAST(line_no AS INTEGER) AS line_no,
           nullif(string_split(line, chr(9))[list_position(header, 'CollectionCode')], '') AS cc_text,
           nullif(string_split(line, chr(9))[list_position(header, 'StructuredFormula')], '') AS sf_text
    FROM prop_rows),
  prop_typed AS (
    SELECT f.chunk_id, f.run_id, f.ids, f.line_no,
           CASE WHEN list_contains(r.property_list, 'CollectionCode') AND regexp_full_match(cc_text, '[+-]?[0-9]+')
                THEN TRY_CAST(cc_text AS BIGINT) END AS CollectionCode,
           CASE WHEN list_contains(r.property_list, 'StructuredFormula') THEN sf_text END AS StructuredFormula
    FROM prop_fields f LEFT JOIN harvest_runs r ON r.run_id = f.run_id),
  attached AS (
    SELECT t.run_id, t.chunk_id, t.line_no AS pos, t.ids[t.line_no + 1] AS id, t.CollectionCode, t.StructuredFormula
    FROM prop_typed t JOIN prop_chunks c ON c.chunk_id = t.chunk_id WHERE len(c.ids) = len(c.data)),
  driving AS (SELECT run_id, id FROM pending UNION SELECT run_id, id FROM test_driving)
SELECT DISTINCT run_id, id, CAST(NULL AS BIGINT) AS CollectionCode, CAST(NULL AS VARCHAR) AS StructuredFormula,
       CAST(NULL AS VARCHAR) AS reduced_formula
FROM driving
WHERE run_id NOT IN (SELECT run_id FROM attached) AND run_id NOT IN (SELECT run_id FROM quota_runs)
