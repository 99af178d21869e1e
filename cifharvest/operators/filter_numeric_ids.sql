-- Id tokens made of ASCII digits only.
WITH t AS (SELECT response_id, list_filter(regexp_split_to_array(regexp_extract(body, '<(?:[A-Za-z_][\w.\-]*:)?idnums(?:\s[^>]*?)?(?:/>|>([^<]*))', 1), '[\s\x{0B}\x{85}\p{Z}]+'), lambda x: x <> '') AS toks FROM search_responses WHERE body IS NOT NULL),
  u AS (SELECT response_id, CAST(unnest(range(len(toks))) AS INTEGER) AS pos, unnest(toks) AS token FROM t)
SELECT response_id, pos, token AS id FROM u WHERE regexp_full_match(token, '[0-9]+')
