-- Distinct order ids touched by any order feed in the three days before 2026-04-27.
WITH assessed_orders AS (
  SELECT
    event_id, event_time, ingested_at, order_id, customer_id, sha256(lower(trim(customer_email, ' '))) AS customer_email, order_events.customer_email AS raw_email, store_id, order_status, currency, gross_amount, discount_amount,
    CAST(timezone('UTC', event_time) AS DATE) AS event_date,
    'order-service' AS source_system,
    1 AS contract_version,
    timezone('UTC', CAST(bronze_date + 1 AS TIMESTAMP)) AS processed_at,
    list_filter([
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
      CASE WHEN discount_amount < 0.00 THEN 'discount_amount:below_minimum' END
    ], lambda x: x IS NOT NULL) AS dq_errors,
    bronze_date
  FROM order_events
),
silver_orders AS (
  SELECT event_id, event_time, ingested_at, order_id, customer_id, customer_email, store_id, order_status, currency, gross_amount, discount_amount, event_date, source_system, contract_version, processed_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, processed_at DESC, event_time DESC, order_id DESC NULLS LAST, customer_id DESC NULLS LAST, raw_email DESC NULLS LAST, store_id DESC NULLS LAST, order_status DESC NULLS LAST, currency DESC NULLS LAST, gross_amount DESC NULLS LAST, discount_amount DESC NULLS LAST) AS rn
    FROM assessed_orders
    WHERE len(dq_errors) = 0
  )
  WHERE rn = 1
),
stg_orders AS (
  SELECT order_id, customer_id, customer_email AS customer_email_hash, store_id, order_status, currency,
         gross_amount, discount_amount, gross_amount - discount_amount AS net_amount,
         event_time AS order_timestamp, CAST(timezone('UTC', event_time) AS DATE) AS order_date, ingested_at, processed_at
  FROM silver_orders
),
assessed_payments AS (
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
assessed_shipments AS (
  SELECT
    event_id, event_time, ingested_at, shipment_id, order_id, carrier, shipment_status, promised_date, delivered_at,
    CAST(timezone('UTC', event_time) AS DATE) AS event_date,
    'fulfillment-service' AS source_system,
    1 AS contract_version,
    timezone('UTC', CAST(bronze_date + 1 AS TIMESTAMP)) AS processed_at,
    list_filter([
      CASE WHEN event_id IS NULL THEN 'event_id:required' END,
      CASE WHEN event_time IS NULL THEN 'event_time:required' END,
      CASE WHEN ingested_at IS NULL THEN 'ingested_at:required' END,
      CASE WHEN shipment_id IS NULL THEN 'shipment_id:required' END,
      CASE WHEN order_id IS NULL THEN 'order_id:required' END,
      CASE WHEN carrier IS NULL THEN 'carrier:required' END,
      CASE WHEN shipment_status IS NULL THEN 'shipment_status:required' END,
      CASE WHEN shipment_status IS NOT NULL AND shipment_status NOT IN ('CREATED', 'DISPATCHED', 'IN_TRANSIT', 'DELIVERED', 'LOST') THEN 'shipment_status:unsupported_value' END
    ], lambda x: x IS NOT NULL) AS dq_errors,
    bronze_date
  FROM shipment_events
),
silver_shipments AS (
  SELECT event_id, event_time, ingested_at, shipment_id, order_id, carrier, shipment_status, promised_date, delivered_at, event_date, source_system, contract_version, processed_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, processed_at DESC, event_time DESC, shipment_id DESC NULLS LAST, order_id DESC NULLS LAST, carrier DESC NULLS LAST, shipment_status DESC NULLS LAST, promised_date DESC NULLS LAST, delivered_at DESC NULLS LAST) AS rn
    FROM assessed_shipments
    WHERE len(dq_errors) = 0
  )
  WHERE rn = 1
),
stg_shipments AS (
  SELECT shipment_id, order_id, carrier, shipment_status, promised_date, delivered_at, event_time AS shipment_created_at, processed_at
  FROM silver_shipments
),
assessed_returns AS (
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
changed AS (
  SELECT DISTINCT order_id FROM (
    SELECT order_id, processed_at FROM stg_orders UNION ALL
    SELECT order_id, processed_at FROM stg_payments UNION ALL
    SELECT order_id, processed_at FROM stg_shipments UNION ALL
    SELECT order_id, processed_at FROM stg_returns
  ) WHERE processed_at >= TIMESTAMPTZ '2026-04-27 00:00:00+00' - INTERVAL 3 DAY AND order_id IS NOT NULL
)
SELECT * FROM changed
