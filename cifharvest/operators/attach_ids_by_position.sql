-- Data lines of accepted chunks with the id requested at the same position.
WITH prop_lines AS (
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
    FROM prop_typed t JOIN prop_chunks c ON c.chunk_id = t.chunk_id WHERE len(c.ids) = len(c.data))
SELECT run_id, chunk_id, pos, id, CollectionCode, StructuredFormula FROM attached
