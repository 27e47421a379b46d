-- One shipment row per order: most recently processed, deterministic ties.
WITH assessed_shipments AS (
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
latest_shipment AS (
  SELECT order_id, shipment_id, carrier, shipment_status, promised_date, delivered_at, shipment_created_at, processed_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY processed_at DESC NULLS LAST, shipment_created_at DESC NULLS LAST,
        shipment_id DESC NULLS LAST, carrier DESC NULLS LAST, shipment_status DESC NULLS LAST, promised_date DESC NULLS LAST,
        delivered_at DESC NULLS LAST) AS rn
    FROM stg_shipments
  ) WHERE rn = 1
)
SELECT * FROM latest_shipment
