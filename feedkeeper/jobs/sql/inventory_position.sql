-- Daily net stock change and movement count per location and SKU, as of 2026-05-11.
WITH assessed_inventory_movements AS (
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
silver_inventory_movements AS (
  SELECT event_id, event_time, ingested_at, movement_id, sku, location_id, movement_type, quantity_delta, event_date, source_system, contract_version, processed_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, processed_at DESC, event_time DESC, movement_id DESC NULLS LAST, sku DESC NULLS LAST, location_id DESC NULLS LAST, movement_type DESC NULLS LAST, quantity_delta DESC NULLS LAST) AS rn
    FROM assessed_inventory_movements
    WHERE len(dq_errors) = 0
  )
  WHERE rn = 1
),
stg_inventory_movements AS (
  SELECT movement_id, sku, location_id, movement_type, quantity_delta, event_time AS movement_timestamp,
         CAST(timezone('UTC', event_time) AS DATE) AS movement_date, processed_at
  FROM silver_inventory_movements
)
SELECT movement_date, location_id, sku, CAST(sum(quantity_delta) AS BIGINT) AS net_quantity_change,
         count(*) AS movement_count, TIMESTAMPTZ '2026-05-11 00:00:00+00' AS refreshed_at
  FROM stg_inventory_movements
  GROUP BY movement_date, location_id, sku
