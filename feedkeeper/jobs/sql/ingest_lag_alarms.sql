-- Per dataset, windows whose maximum delivery lag is over five minutes for three consecutive windows.
WITH lags AS (
  SELECT 'orders' AS dataset, ingested_at, (epoch_us(ingested_at) - epoch_us(event_time)) / 1000.0 AS lag_ms FROM order_events WHERE ingested_at IS NOT NULL AND event_time IS NOT NULL
  UNION ALL SELECT 'payments' AS dataset, ingested_at, (epoch_us(ingested_at) - epoch_us(event_time)) / 1000.0 AS lag_ms FROM payment_events WHERE ingested_at IS NOT NULL AND event_time IS NOT NULL
  UNION ALL SELECT 'inventory_movements' AS dataset, ingested_at, (epoch_us(ingested_at) - epoch_us(event_time)) / 1000.0 AS lag_ms FROM movement_events WHERE ingested_at IS NOT NULL AND event_time IS NOT NULL
  UNION ALL SELECT 'shipments' AS dataset, ingested_at, (epoch_us(ingested_at) - epoch_us(event_time)) / 1000.0 AS lag_ms FROM shipment_events WHERE ingested_at IS NOT NULL AND event_time IS NOT NULL
  UNION ALL SELECT 'returns' AS dataset, ingested_at, (epoch_us(ingested_at) - epoch_us(event_time)) / 1000.0 AS lag_ms FROM return_events WHERE ingested_at IS NOT NULL AND event_time IS NOT NULL
),
w AS (
  SELECT dataset, to_timestamp(floor(epoch(ingested_at) / 300) * 300) AS window_start, max(lag_ms)::DOUBLE AS stat_value
  FROM lags GROUP BY ALL
),
b AS (SELECT * FROM w WHERE stat_value > 300000)
SELECT b.dataset, b.window_start, b.window_start + INTERVAL 5 MINUTE AS window_end, b.stat_value
FROM b
WHERE (SELECT count(*) FROM b p WHERE p.dataset = b.dataset
        AND p.window_start BETWEEN b.window_start - INTERVAL 10 MINUTE AND b.window_start) = 3
