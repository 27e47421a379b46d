-- Bronze files whose delivered rows differ from the ready marker's expected count.
WITH markers AS (
  SELECT dataset, source_file, min(manifest_date) AS manifest_date, CAST(sum(expected_rows) AS BIGINT) AS expected_rows
  FROM (SELECT DISTINCT * FROM ready_markers) GROUP BY ALL
),
ready AS (SELECT DISTINCT manifest_date AS day FROM markers),
delivered AS (
  SELECT 'orders' AS dataset, source_file, bronze_date, count(*) AS delivered_rows FROM order_events GROUP BY ALL
  UNION ALL SELECT 'payments' AS dataset, source_file, bronze_date, count(*) AS delivered_rows FROM payment_events GROUP BY ALL
  UNION ALL SELECT 'inventory_movements' AS dataset, source_file, bronze_date, count(*) AS delivered_rows FROM movement_events GROUP BY ALL
  UNION ALL SELECT 'shipments' AS dataset, source_file, bronze_date, count(*) AS delivered_rows FROM shipment_events GROUP BY ALL
  UNION ALL SELECT 'returns' AS dataset, source_file, bronze_date, count(*) AS delivered_rows FROM return_events GROUP BY ALL
),
files AS (
  SELECT coalesce(m.dataset, d.dataset) AS dataset, coalesce(m.source_file, d.source_file) AS source_file,
         m.manifest_date, d.bronze_date, m.expected_rows, d.delivered_rows
  FROM markers m FULL OUTER JOIN delivered d ON m.dataset = d.dataset AND m.source_file = d.source_file
)
SELECT dataset, coalesce(manifest_date, bronze_date) AS day, source_file, expected_rows,
       CAST(coalesce(delivered_rows, 0) AS BIGINT) AS delivered_rows
FROM files
WHERE (manifest_date IS NOT NULL OR bronze_date IN (SELECT day FROM ready))
  AND (expected_rows IS NULL OR expected_rows <> coalesce(delivered_rows, 0))
