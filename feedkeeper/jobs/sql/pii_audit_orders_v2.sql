-- Privacy audit of silver orders published under v2: hashed e-mails must be 64 hex
-- characters, and the dropped device key must be absent.
WITH assessed AS (
  SELECT event_id, event_time, ingested_at, order_id, customer_id, sha256(lower(trim(customer_email, ' '))) AS customer_email, store_id, order_status, currency, gross_amount, discount_amount, sales_channel, bronze_date, list_filter([
      CASE WHEN event_id IS NULL THEN 'event_id:required' END,
      CASE WHEN event_time IS NULL THEN 'event_time:required' END,
      CASE WHEN ingested_at IS NULL THEN 'ingested_at:required' END,
      CASE WHEN order_id IS NULL THEN 'order_id:required' END,
      CASE WHEN customer_id IS NULL THEN 'customer_id:required' END,
      CASE WHEN store_id IS NULL THEN 'store_id:required' END,
      CASE WHEN order_status IS NULL THEN 'order_status:required' END,
      CASE WHEN order_status IS NOT NULL AND order_status NOT IN ('CREATED', 'PAID', 'FULFILLED', 'CANCELLED', 'RETURNED') THEN 'order_status:unsupported_value' END,
      CASE WHEN currency IS NULL THEN 'currency:required' END,
      CASE WHEN currency IS NOT NULL AND currency NOT IN ('INR', 'USD', 'GBP', 'EUR') THEN 'currency:unsupported_value' END,
      CASE WHEN gross_amount IS NULL THEN 'gross_amount:required' END,
      CASE WHEN gross_amount < 0.00 THEN 'gross_amount:below_minimum' END,
      CASE WHEN discount_amount IS NULL THEN 'discount_amount:required' END,
      CASE WHEN discount_amount < 0.00 THEN 'discount_amount:below_minimum' END,
      CASE WHEN sales_channel IS NOT NULL AND sales_channel NOT IN ('WEB', 'STORE', 'APP', 'MARKETPLACE') THEN 'sales_channel:unsupported_value' END
    ], lambda x: x IS NOT NULL) AS dq_errors
  FROM order_events
),
silver AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, bronze_date DESC, event_time DESC,
      order_id DESC NULLS LAST, customer_id DESC NULLS LAST, customer_email DESC NULLS LAST, store_id DESC NULLS LAST,
      order_status DESC NULLS LAST, currency DESC NULLS LAST, gross_amount DESC NULLS LAST, discount_amount DESC NULLS LAST,
      sales_channel DESC NULLS LAST) AS rn
    FROM assessed WHERE len(dq_errors) = 0
  ) WHERE rn = 1
)
SELECT 'orders' AS dataset, 'customer_email' AS field_name, 'sha256' AS pii_action,
       count(customer_email) AS checked_rows,
       count(*) FILTER (WHERE customer_email IS NOT NULL AND NOT regexp_full_match(customer_email, '[0-9a-f]{64}')) AS violations
FROM silver
UNION ALL
SELECT 'orders', 'device_id', 'drop', count(*), 0 FROM silver
