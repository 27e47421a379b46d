-- Per dataset and day from 2026-04-01 to 2026-05-10: bronze presence, manifest counts and batch counts.
WITH assessed_orders AS (
  SELECT
    event_id, event_time, ingested_at, order_id, customer_id, sha256(lower(trim(customer_email, ' '))) AS customer_email, store_id, order_status, currency, gross_amount, discount_amount,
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
assessed_inventory_movements AS (
  SELECT
    event_id, event_time, ingested_at, movement_id, sku, location_id, movement_type, quantity_delta,
    CAST(timezone('UTC', event_time) AS DATE) AS event_date,
    'inventory-service' AS source_system,
    1 AS contract_version,
    timezone('UTC', CAST(bronze_date + 1 AS TIMESTAMP)) AS processed_at,
    list_filter([
      CASE WHEN event_id IS NULL THEN 'event_id:required' END,
      CASE WHEN event_time IS NULL THEN 'event_time:required' END,
      CASE WHEN ingested_at IS NULL THEN 'ingested_at:required' END,
      CASE WHEN movement_id IS NULL THEN 'movement_id:required' END,
      CASE WHEN sku IS NULL THEN 'sku:required' END,
      CASE WHEN location_id IS NULL THEN 'location_id:required' END,
      CASE WHEN movement_type IS NULL THEN 'movement_type:required' END,
      CASE WHEN movement_type IS NOT NULL AND movement_type NOT IN ('RECEIPT', 'SALE', 'RETURN', 'ADJUSTMENT', 'TRANSFER_IN', 'TRANSFER_OUT') THEN 'movement_type:unsupported_value' END,
      CASE WHEN quantity_delta IS NULL THEN 'quantity_delta:required' END
    ], lambda x: x IS NOT NULL) AS dq_errors,
    bronze_date
  FROM movement_events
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
counts AS (
  SELECT 'orders' AS dataset, bronze_date, count(*) AS input_rows,
         count(*) FILTER (WHERE len(dq_errors) = 0) AS valid_rows_before_deduplication,
         count(DISTINCT event_id) FILTER (WHERE len(dq_errors) = 0) AS published_rows
  FROM assessed_orders GROUP BY bronze_date
  UNION ALL
  SELECT 'payments' AS dataset, bronze_date, count(*) AS input_rows,
         count(*) FILTER (WHERE len(dq_errors) = 0) AS valid_rows_before_deduplication,
         count(DISTINCT event_id) FILTER (WHERE len(dq_errors) = 0) AS published_rows
  FROM assessed_payments GROUP BY bronze_date
  UNION ALL
  SELECT 'inventory_movements' AS dataset, bronze_date, count(*) AS input_rows,
         count(*) FILTER (WHERE len(dq_errors) = 0) AS valid_rows_before_deduplication,
         count(DISTINCT event_id) FILTER (WHERE len(dq_errors) = 0) AS published_rows
  FROM assessed_inventory_movements GROUP BY bronze_date
  UNION ALL
  SELECT 'shipments' AS dataset, bronze_date, count(*) AS input_rows,
         count(*) FILTER (WHERE len(dq_errors) = 0) AS valid_rows_before_deduplication,
         count(DISTINCT event_id) FILTER (WHERE len(dq_errors) = 0) AS published_rows
  FROM assessed_shipments GROUP BY bronze_date
  UNION ALL
  SELECT 'returns' AS dataset, bronze_date, count(*) AS input_rows,
         count(*) FILTER (WHERE len(dq_errors) = 0) AS valid_rows_before_deduplication,
         count(DISTINCT event_id) FILTER (WHERE len(dq_errors) = 0) AS published_rows
  FROM assessed_returns GROUP BY bronze_date
),
cal AS (
  SELECT dataset, CAST(day AS DATE) AS day
  FROM (VALUES ('orders'), ('payments'), ('inventory_movements'), ('shipments'), ('returns')) v(dataset),
       range(DATE '2026-04-01', DATE '2026-05-11', INTERVAL 1 DAY) r(day)
),
expected AS (
  SELECT dataset, manifest_date AS day, CAST(sum(expected_rows) AS BIGINT) AS expected_rows
  FROM (SELECT DISTINCT * FROM ready_markers) GROUP BY ALL
)
SELECT cal.dataset, cal.day, c.input_rows IS NOT NULL AS bronze_present, e.expected_rows,
       CAST(coalesce(c.input_rows, 0) AS BIGINT) AS input_rows,
       CAST(coalesce(c.published_rows, 0) AS BIGINT) AS published_rows,
       CAST(coalesce(c.valid_rows_before_deduplication - c.published_rows, 0) AS BIGINT) AS duplicate_rows,
       CAST(coalesce(c.input_rows - c.valid_rows_before_deduplication, 0) AS BIGINT) AS quarantined_rows,
       coalesce(coalesce(c.input_rows, 0) = e.expected_rows, false) AS matches_manifest
FROM cal
LEFT JOIN counts c ON c.dataset = cal.dataset AND c.bronze_date = cal.day
LEFT JOIN expected e ON e.dataset = cal.dataset AND e.day = cal.day
