-- The latest status-200 cif response per run and id, with its artifact path.
WITH folders AS (
    SELECT run_id, array_to_string(anions, '_') || '_elements_'
           || array_to_string(list_transform(num_elements, lambda x: CAST(x AS VARCHAR)), '_') AS folder
    FROM harvest_runs),
  p AS (SELECT DISTINCT * FROM payload_responses WHERE kind = 'cif' AND status = 200),
  r AS (SELECT *, row_number() OVER (PARTITION BY run_id, id ORDER BY received_at DESC, response_id DESC) AS rn FROM p)
SELECT r.run_id, r.id, f.folder || '/cifs/' || r.id || '.cif' AS path, r.content
FROM r JOIN folders f ON f.run_id = r.run_id WHERE rn = 1
