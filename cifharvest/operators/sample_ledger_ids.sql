-- Five first ledger ids per test run that names none.
WITH sampling AS (SELECT run_id, started_at FROM harvest_runs WHERE mode = 'test' AND len(test_ids) = 0),
  sample_candidates AS (
    SELECT DISTINCT s.run_id, l.id FROM sampling s
    JOIN (SELECT trim(line, ' ' || chr(9) || chr(13)) AS id, logged_at FROM ledger_lines) l ON l.logged_at < s.started_at
    WHERE l.id <> ''),
  sample AS (
    SELECT * FROM (
      SELECT run_id, id, row_number() OVER (PARTITION BY run_id ORDER BY length(id), id) AS rank
      FROM sample_candidates) WHERE rank <= 5)
SELECT run_id, CAST(rank AS INTEGER) AS rank, id FROM sample
