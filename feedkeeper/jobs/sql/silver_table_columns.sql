-- Columns of the five v1 silver tables in contract layout.
WITH f AS (
  SELECT DISTINCT fc.dataset, cf.position, cf.field_name, cf.data_type
  FROM contract_fields cf JOIN feed_contracts fc ON fc.contract_key = cf.contract_key
  WHERE fc.version = 1
),
cols AS (
  SELECT dataset, position, field_name,
         CASE data_type WHEN 'integer' THEN 'int' WHEN 'long' THEN 'bigint' ELSE data_type END AS spark_type
  FROM f
  UNION ALL
  SELECT dataset, 1000 + n, name, t
  FROM (SELECT DISTINCT dataset FROM f),
       (VALUES (1, 'event_date', 'date'), (2, 'source_system', 'string'), (3, 'contract_version', 'int'), (4, 'processed_at', 'timestamp')) v(n, name, t)
)
SELECT dataset AS table_name, CAST(row_number() OVER (PARTITION BY dataset ORDER BY position) AS INTEGER) AS ordinal,
       field_name AS column_name, spark_type, field_name = 'event_date' AS partition_column
FROM cols
