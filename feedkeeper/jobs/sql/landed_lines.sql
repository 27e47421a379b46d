-- Raw lines as bronze stores them: non-blank payloads unchanged, plus the top-level event id.
WITH t AS (
  SELECT *, regexp_replace(payload, '^\s+|\s+$', '', 'g') AS body FROM bronze_lines
)
SELECT record_id, dataset, bronze_date, bronze_hour, source_file, line_no, arrived_at,
       CASE WHEN json_valid(body) THEN
         CASE WHEN json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.event_id')) = 'VARCHAR'
              THEN json_extract_string(body, '$.event_id') END
       END AS event_id,
       payload
FROM t WHERE body <> ''
