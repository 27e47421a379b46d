-- Every order delivery with its rule failures and status, masked after assessment.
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
)
SELECT event_id, event_time, ingested_at, order_id, customer_id, customer_email, store_id, order_status, currency, gross_amount, discount_amount, event_date, source_system, contract_version, processed_at,
       dq_errors, CASE WHEN len(dq_errors) = 0 THEN 'VALID' ELSE 'QUARANTINED' END AS dq_status
FROM assessed_orders
