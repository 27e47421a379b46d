-- Non-blank landing lines that are not JSON objects or arrays of objects.
WITH t AS (
  SELECT *, regexp_replace(payload, '^\s+|\s+$', '', 'g') AS body FROM bronze_lines
)
SELECT record_id, dataset, source_file, line_no, bronze_date, CAST(length(payload) AS INTEGER) AS payload_chars
FROM t
WHERE body <> ''
  AND NOT CASE WHEN json_valid(body) THEN
    json_type(body) = 'OBJECT'
    OR (json_type(body) = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true))
  ELSE false END
