-- Baseline silver stock movements against silver after the v2 replay, as multisets of rows
-- (processed_at and contract_version ignored, quantity_delta as a number).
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
replayed_ids AS (
  SELECT DISTINCT event_id FROM assessed_inventory_movements WHERE len(dq_errors) > 0 AND event_id IS NOT NULL
),
v2 AS (
  SELECT event_id, event_time, ingested_at, movement_id, sku, location_id, movement_type,
         CAST(quantity_delta AS BIGINT) AS quantity_delta
  FROM movement_events
  WHERE event_id IN (SELECT event_id FROM replayed_ids)
    AND event_time IS NOT NULL AND ingested_at IS NOT NULL AND movement_id IS NOT NULL AND sku IS NOT NULL
    AND location_id IS NOT NULL AND quantity_delta IS NOT NULL
    AND movement_type IN ('RECEIPT', 'SALE', 'RETURN', 'ADJUSTMENT', 'TRANSFER_IN', 'TRANSFER_OUT', 'WRITE_OFF')
),
v2_best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, event_time DESC, movement_id DESC NULLS LAST, sku DESC NULLS LAST, location_id DESC NULLS LAST, movement_type DESC NULLS LAST, quantity_delta DESC NULLS LAST) AS rn
    FROM v2
  ) WHERE rn = 1
),
replayed AS (
  SELECT event_id, event_time, ingested_at, movement_id, sku, location_id, movement_type, quantity_delta,
         CAST(timezone('UTC', event_time) AS DATE) AS event_date, 'inventory-service' AS source_system, 2 AS contract_version,
         TIMESTAMPTZ '2026-05-12 00:00:00+00' AS processed_at
  FROM v2_best
),
after_replay AS (
  SELECT event_id, event_time, ingested_at, movement_id, sku, location_id, movement_type, CAST(quantity_delta AS BIGINT) AS quantity_delta,
         event_date, source_system, contract_version, processed_at
  FROM silver_inventory_movements WHERE event_id NOT IN (SELECT event_id FROM replayed)
  UNION ALL
  SELECT * FROM replayed
),
b AS (SELECT event_id, event_time, ingested_at, movement_id, sku, location_id, movement_type, CAST(quantity_delta AS BIGINT) AS quantity_delta, event_date, source_system, count(*) AS n FROM silver_inventory_movements GROUP BY ALL),
c AS (SELECT event_id, event_time, ingested_at, movement_id, sku, location_id, movement_type, quantity_delta, event_date, source_system, count(*) AS n FROM after_replay GROUP BY ALL),
j AS (
  SELECT coalesce(b.n, 0) AS bn, coalesce(c.n, 0) AS cn
  FROM b FULL OUTER JOIN c ON b.event_id IS NOT DISTINCT FROM c.event_id AND b.event_time IS NOT DISTINCT FROM c.event_time AND b.ingested_at IS NOT DISTINCT FROM c.ingested_at AND b.movement_id IS NOT DISTINCT FROM c.movement_id AND b.sku IS NOT DISTINCT FROM c.sku AND b.location_id IS NOT DISTINCT FROM c.location_id AND b.movement_type IS NOT DISTINCT FROM c.movement_type AND b.quantity_delta IS NOT DISTINCT FROM c.quantity_delta AND b.event_date IS NOT DISTINCT FROM c.event_date AND b.source_system IS NOT DISTINCT FROM c.source_system
)
SELECT CAST(sum(bn) AS BIGINT) AS baseline_rows, CAST(sum(cn) AS BIGINT) AS candidate_rows,
       CAST(sum(greatest(bn - cn, 0)) AS BIGINT) AS only_baseline, CAST(sum(greatest(cn - bn, 0)) AS BIGINT) AS only_candidate,
       CAST(sum(least(bn, cn)) AS BIGINT) AS matched,
       sum(greatest(bn - cn, 0)) = 0 AND sum(greatest(cn - bn, 0)) = 0 AS identical
FROM j
