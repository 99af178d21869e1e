-- Each test run's given ids exactly as given.
SELECT run_id, CAST(unnest(range(len(test_ids))) AS INTEGER) AS pos, unnest(test_ids) AS id
FROM harvest_runs WHERE mode = 'test' AND len(test_ids) > 0
