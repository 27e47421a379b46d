-- Composite mart keys occurring more than once after the incremental refresh (expected none).
WITH sales AS (
WITH assessed_orders_s1 AS (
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
  WHERE bronze_date < DATE '2026-04-20'
),
silver_orders_s1 AS (
  SELECT event_id, event_time, ingested_at, order_id, customer_id, customer_email, store_id, order_status, currency, gross_amount, discount_amount, event_date, source_system, contract_version, processed_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, processed_at DESC, event_time DESC, order_id DESC NULLS LAST, customer_id DESC NULLS LAST, raw_email DESC NULLS LAST, store_id DESC NULLS LAST, order_status DESC NULLS LAST, currency DESC NULLS LAST, gross_amount DESC NULLS LAST, discount_amount DESC NULLS LAST) AS rn
    FROM assessed_orders_s1
    WHERE len(dq_errors) = 0
  )
  WHERE rn = 1
),
stg_orders_s1 AS (
  SELECT order_id, customer_id, customer_email AS customer_email_hash, store_id, order_status, currency,
         gross_amount, discount_amount, gross_amount - discount_amount AS net_amount,
         event_time AS order_timestamp, CAST(timezone('UTC', event_time) AS DATE) AS order_date, ingested_at, processed_at
  FROM silver_orders_s1
),
assessed_orders_s2 AS (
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
  WHERE bronze_date < DATE '2026-04-27'
),
silver_orders_s2 AS (
  SELECT event_id, event_time, ingested_at, order_id, customer_id, customer_email, store_id, order_status, currency, gross_amount, discount_amount, event_date, source_system, contract_version, processed_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, processed_at DESC, event_time DESC, order_id DESC NULLS LAST, customer_id DESC NULLS LAST, raw_email DESC NULLS LAST, store_id DESC NULLS LAST, order_status DESC NULLS LAST, currency DESC NULLS LAST, gross_amount DESC NULLS LAST, discount_amount DESC NULLS LAST) AS rn
    FROM assessed_orders_s2
    WHERE len(dq_errors) = 0
  )
  WHERE rn = 1
),
stg_orders_s2 AS (
  SELECT order_id, customer_id, customer_email AS customer_email_hash, store_id, order_status, currency,
         gross_amount, discount_amount, gross_amount - discount_amount AS net_amount,
         event_time AS order_timestamp, CAST(timezone('UTC', event_time) AS DATE) AS order_date, ingested_at, processed_at
  FROM silver_orders_s2
),
state1 AS (
  SELECT order_date, store_id, currency, count(DISTINCT order_id) AS order_count,
         CAST(sum(gross_amount) AS DECIMAL(28,2)) AS gross_sales,
         CAST(sum(discount_amount) AS DECIMAL(28,2)) AS discount_amount,
         CAST(sum(net_amount) AS DECIMAL(29,2)) AS net_sales,
         TIMESTAMPTZ '2026-04-20 00:00:00+00' AS refreshed_at
  FROM stg_orders_s1
  WHERE order_status IN ('PAID', 'FULFILLED', 'RETURNED')
  GROUP BY order_date, store_id, currency
),
slice AS (
  SELECT order_date, store_id, currency, count(DISTINCT order_id) AS order_count,
         CAST(sum(gross_amount) AS DECIMAL(28,2)) AS gross_sales,
         CAST(sum(discount_amount) AS DECIMAL(28,2)) AS discount_amount,
         CAST(sum(net_amount) AS DECIMAL(29,2)) AS net_sales,
         TIMESTAMPTZ '2026-04-27 00:00:00+00' AS refreshed_at
  FROM stg_orders_s2
  WHERE order_status IN ('PAID', 'FULFILLED', 'RETURNED') AND order_date >= DATE '2026-04-24'
  GROUP BY order_date, store_id, currency
)
SELECT * FROM slice
UNION ALL
SELECT s1.* FROM state1 s1
WHERE NOT EXISTS (SELECT 1 FROM slice s WHERE s.order_date IS NOT DISTINCT FROM s1.order_date
                  AND s.store_id IS NOT DISTINCT FROM s1.store_id AND s.currency IS NOT DISTINCT FROM s1.currency)
),
inv AS (
WITH assessed_inventory_movements_s1 AS (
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
  WHERE bronze_date < DATE '2026-04-20'
),
silver_inventory_movements_s1 AS (
  SELECT event_id, event_time, ingested_at, movement_id, sku, location_id, movement_type, quantity_delta, event_date, source_system, contract_version, processed_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, processed_at DESC, event_time DESC, movement_id DESC NULLS LAST, sku DESC NULLS LAST, location_id DESC NULLS LAST, movement_type DESC NULLS LAST, quantity_delta DESC NULLS LAST) AS rn
    FROM assessed_inventory_movements_s1
    WHERE len(dq_errors) = 0
  )
  WHERE rn = 1
),
stg_inventory_movements_s1 AS (
  SELECT movement_id, sku, location_id, movement_type, quantity_delta, event_time AS movement_timestamp,
         CAST(timezone('UTC', event_time) AS DATE) AS movement_date, processed_at
  FROM silver_inventory_movements_s1
),
assessed_inventory_movements_s2 AS (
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
  WHERE bronze_date < DATE '2026-04-27'
),
silver_inventory_movements_s2 AS (
  SELECT event_id, event_time, ingested_at, movement_id, sku, location_id, movement_type, quantity_delta, event_date, source_system, contract_version, processed_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, processed_at DESC, event_time DESC, movement_id DESC NULLS LAST, sku DESC NULLS LAST, location_id DESC NULLS LAST, movement_type DESC NULLS LAST, quantity_delta DESC NULLS LAST) AS rn
    FROM assessed_inventory_movements_s2
    WHERE len(dq_errors) = 0
  )
  WHERE rn = 1
),
stg_inventory_movements_s2 AS (
  SELECT movement_id, sku, location_id, movement_type, quantity_delta, event_time AS movement_timestamp,
         CAST(timezone('UTC', event_time) AS DATE) AS movement_date, processed_at
  FROM silver_inventory_movements_s2
),
state1 AS (
  SELECT movement_date, location_id, sku, CAST(sum(quantity_delta) AS BIGINT) AS net_quantity_change,
         count(*) AS movement_count, TIMESTAMPTZ '2026-04-20 00:00:00+00' AS refreshed_at
  FROM stg_inventory_movements_s1
  GROUP BY movement_date, location_id, sku
),
slice AS (
  SELECT movement_date, location_id, sku, CAST(sum(quantity_delta) AS BIGINT) AS net_quantity_change,
         count(*) AS movement_count, TIMESTAMPTZ '2026-04-27 00:00:00+00' AS refreshed_at
  FROM stg_inventory_movements_s2 WHERE movement_date >= DATE '2026-04-24'
  GROUP BY movement_date, location_id, sku
)
SELECT * FROM slice
UNION ALL
SELECT s1.* FROM state1 s1
WHERE NOT EXISTS (SELECT 1 FROM slice s WHERE s.movement_date IS NOT DISTINCT FROM s1.movement_date
                  AND s.location_id IS NOT DISTINCT FROM s1.location_id AND s.sku IS NOT DISTINCT FROM s1.sku)
)
SELECT 'fct_daily_sales' AS model,
       concat_ws('|', coalesce(strftime(order_date, '%Y-%m-%d'), ''), coalesce(store_id, ''), coalesce(currency, '')) AS grain_key,
       count(*) AS row_count
FROM sales GROUP BY order_date, store_id, currency HAVING count(*) > 1
UNION ALL
SELECT 'fct_inventory_position',
       concat_ws('|', coalesce(strftime(movement_date, '%Y-%m-%d'), ''), coalesce(location_id, ''), coalesce(sku, '')),
       count(*)
FROM inv GROUP BY movement_date, location_id, sku HAVING count(*) > 1
