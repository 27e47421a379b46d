-- Captured payment total per order.
WITH assessed_payments AS (
  SELECT
    event_id, event_time, ingested_at, payment_id, order_id, payment_status, payment_method, currency, amount,
    CAST(timezone('UTC', event_time) AS DATE) AS event_date,
    'payment-service' AS source_system,
    1 AS contract_version,
    timezone('UTC', CAST(bronze_date + 1 AS TIMESTAMP)) AS processed_at,
    list_filter([
      CASE WHEN event_id IS NULL THEN 'event_id:required' END,
      CASE WHEN event_time IS NULL THEN 'event_time:required' END,
      CASE WHEN ingested_at IS NULL THEN 'ingested_at:required' END,
      CASE WHEN payment_id IS NULL THEN 'payment_id:required' END,
      CASE WHEN order_id IS NULL THEN 'order_id:required' END,
      CASE WHEN payment_status IS NULL THEN 'payment_status:required' END,
      CASE WHEN payment_status IS NOT NULL AND payment_status NOT IN ('AUTHORIZED', 'CAPTURED', 'FAILED', 'REFUNDED') THEN 'payment_status:unsupported_value' END,
      CASE WHEN payment_method IS NULL THEN 'payment_method:required' END,
      CASE WHEN payment_method IS NOT NULL AND payment_method NOT IN ('CARD', 'UPI', 'WALLET', 'BANK_TRANSFER', 'COD') THEN 'payment_method:unsupported_value' END,
      CASE WHEN currency IS NULL THEN 'currency:required' END,
      CASE WHEN currency IS NOT NULL AND currency NOT IN ('INR', 'USD', 'GBP', 'EUR') THEN 'currency:unsupported_value' END,
      CASE WHEN amount IS NULL THEN 'amount:required' END,
      CASE WHEN amount < 0.00 THEN 'amount:below_minimum' END
    ], lambda x: x IS NOT NULL) AS dq_errors,
    bronze_date
  FROM payment_events
),
silver_payments AS (
  SELECT event_id, event_time, ingested_at, payment_id, order_id, payment_status, payment_method, currency, amount, event_date, source_system, contract_version, processed_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, processed_at DESC, event_time DESC, payment_id DESC NULLS LAST, order_id DESC NULLS LAST, payment_status DESC NULLS LAST, payment_method DESC NULLS LAST, currency DESC NULLS LAST, amount DESC NULLS LAST) AS rn
    FROM assessed_payments
    WHERE len(dq_errors) = 0
  )
  WHERE rn = 1
),
stg_payments AS (
  SELECT payment_id, order_id, payment_status, payment_method, currency, amount, event_time AS payment_timestamp, processed_at
  FROM silver_payments
),
captured_payments AS (
  SELECT order_id, CAST(sum(CASE WHEN payment_status = 'CAPTURED' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS captured_amount
  FROM stg_payments GROUP BY order_id
)
SELECT * FROM captured_payments
