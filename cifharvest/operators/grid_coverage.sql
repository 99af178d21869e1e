-- Per searched cell: catalogue size, distinct found ids and found ids stored.
WITH grid AS (
    SELECT DISTINCT r.run_id, r.started_at, a.anion, n.num_elements
    FROM harvest_runs r
    CROSS JOIN LATERAL (SELECT unnest(r.anions) AS anion) a
    CROSS JOIN LATERAL (SELECT unnest(r.num_elements) AS num_elements) n
    WHERE r.mode = 'normal'),
  hits AS (
    SELECT run_id, anion, num_elements, unnest(list_filter(regexp_split_to_array(regexp_extract(body, '<(?:[A-Za-z_][\w.\-]*:)?idnums(?:\s[^>]*?)?(?:/>|>([^<]*))', 1), '[\s\x{0B}\x{85}\p{Z}]+'), lambda x: x <> '')) AS id
    FROM search_responses WHERE status = 200 AND content_type IS NOT NULL AND contains(content_type, 'application/xml') AND body IS NOT NULL),
  numeric_hits AS (SELECT * FROM hits WHERE regexp_full_match(id, '[0-9]+')),
  ledger AS (
    SELECT id, min(logged_at) AS first_logged_at FROM (
      SELECT trim(line, ' ' || chr(9) || chr(13)) AS id, logged_at FROM ledger_lines) WHERE id <> '' GROUP BY id),
  cells AS (SELECT DISTINCT anion, num_elements FROM grid),
  stored AS (SELECT id FROM payload_responses WHERE kind = 'cif' AND status = 200 UNION SELECT id FROM ledger),
  found AS (SELECT DISTINCT h.anion, h.num_elements, h.id FROM numeric_hits h)
SELECT c.anion, c.num_elements,
       (SELECT count(*) FROM catalog_entries e WHERE e.content_type = 'EXPERIMENTAL_INORGANIC'
          AND e.num_elements = c.num_elements AND list_contains(e.anions, c.anion)) AS catalogue_entries,
       (SELECT count(*) FROM found f WHERE f.anion = c.anion AND f.num_elements = c.num_elements) AS found,
       (SELECT count(*) FROM found f WHERE f.anion = c.anion AND f.num_elements = c.num_elements
          AND f.id IN (SELECT id FROM stored)) AS stored
FROM cells c
