-- Daily sales per store and currency over revenue-status order events, as of 2026-05-11.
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
)
SELECT order_date, store_id, currency, count(DISTINCT order_id) AS order_count,
         CAST(sum(gross_amount) AS DECIMAL(28,2)) AS gross_sales,
         CAST(sum(discount_amount) AS DECIMAL(28,2)) AS discount_amount,
         CAST(sum(net_amount) AS DECIMAL(29,2)) AS net_sales,
         TIMESTAMPTZ '2026-05-11 00:00:00+00' AS refreshed_at
  FROM stg_orders
  WHERE order_status IN ('PAID', 'FULFILLED', 'RETURNED')
  GROUP BY order_date, store_id, currency
