-- Refund total per order over received or refunded returns.
WITH assessed_returns AS (
  SELECT
    event_id, event_time, ingested_at, return_id, order_id, sku, return_status, reason_code, quantity, refund_amount,
    CAST(timezone('UTC', event_time) AS DATE) AS event_date,
    'returns-service' AS source_system,
    1 AS contract_version,
    timezone('UTC', CAST(bronze_date + 1 AS TIMESTAMP)) AS processed_at,
    list_filter([
      CASE WHEN event_id IS NULL THEN 'event_id:required' END,
      CASE WHEN event_time IS NULL THEN 'event_time:required' END,
      CASE WHEN ingested_at IS NULL THEN 'ingested_at:required' END,
      CASE WHEN return_id IS NULL THEN 'return_id:required' END,
      CASE WHEN order_id IS NULL THEN 'order_id:required' END,
      CASE WHEN sku IS NULL THEN 'sku:required' END,
      CASE WHEN return_status IS NULL THEN 'return_status:required' END,
      CASE WHEN return_status IS NOT NULL AND return_status NOT IN ('REQUESTED', 'APPROVED', 'RECEIVED', 'REJECTED', 'REFUNDED') THEN 'return_status:unsupported_value' END,
      CASE WHEN reason_code IS NULL THEN 'reason_code:required' END,
      CASE WHEN quantity IS NULL THEN 'quantity:required' END,
      CASE WHEN quantity < 1 THEN 'quantity:below_minimum' END,
      CASE WHEN refund_amount < 0.00 THEN 'refund_amount:below_minimum' END
    ], lambda x: x IS NOT NULL) AS dq_errors,
    bronze_date
  FROM return_events
),
silver_returns AS (
  SELECT event_id, event_time, ingested_at, return_id, order_id, sku, return_status, reason_code, quantity, refund_amount, event_date, source_system, contract_version, processed_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, processed_at DESC, event_time DESC, return_id DESC NULLS LAST, order_id DESC NULLS LAST, sku DESC NULLS LAST, return_status DESC NULLS LAST, reason_code DESC NULLS LAST, quantity DESC NULLS LAST, refund_amount DESC NULLS LAST) AS rn
    FROM assessed_returns
    WHERE len(dq_errors) = 0
  )
  WHERE rn = 1
),
stg_returns AS (
  SELECT return_id, order_id, sku, return_status, reason_code, quantity, refund_amount, event_time AS return_timestamp, processed_at
  FROM silver_returns
),
order_refunds AS (
  SELECT order_id, CAST(coalesce(sum(CASE WHEN return_status IN ('RECEIVED', 'REFUNDED') THEN refund_amount END), 0) AS DECIMAL(28,2)) AS refund_amount
  FROM stg_returns GROUP BY order_id
)
SELECT * FROM order_refunds
