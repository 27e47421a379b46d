-- Per dataset and landing day: late, very late, early and outside-lookback deliveries.
WITH d AS (
  SELECT 'orders' AS dataset, bronze_date, event_time, (epoch_us(ingested_at) - epoch_us(event_time)) / 1000000.0 AS lag FROM order_events WHERE event_time IS NOT NULL AND ingested_at IS NOT NULL
  UNION ALL SELECT 'payments' AS dataset, bronze_date, event_time, (epoch_us(ingested_at) - epoch_us(event_time)) / 1000000.0 AS lag FROM payment_events WHERE event_time IS NOT NULL AND ingested_at IS NOT NULL
  UNION ALL SELECT 'inventory_movements' AS dataset, bronze_date, event_time, (epoch_us(ingested_at) - epoch_us(event_time)) / 1000000.0 AS lag FROM movement_events WHERE event_time IS NOT NULL AND ingested_at IS NOT NULL
  UNION ALL SELECT 'shipments' AS dataset, bronze_date, event_time, (epoch_us(ingested_at) - epoch_us(event_time)) / 1000000.0 AS lag FROM shipment_events WHERE event_time IS NOT NULL AND ingested_at IS NOT NULL
  UNION ALL SELECT 'returns' AS dataset, bronze_date, event_time, (epoch_us(ingested_at) - epoch_us(event_time)) / 1000000.0 AS lag FROM return_events WHERE event_time IS NOT NULL AND ingested_at IS NOT NULL
)
SELECT dataset, bronze_date, count(*) AS deliveries,
       count(*) FILTER (WHERE lag > 3600) AS late_rows,
       count(*) FILTER (WHERE lag > 86400) AS very_late_rows,
       count(*) FILTER (WHERE lag < 0) AS early_rows,
       count(*) FILTER (WHERE CAST(timezone('UTC', event_time) AS DATE) < bronze_date - 2) AS outside_lookback_rows,
       max(lag)::DOUBLE AS max_lag_seconds
FROM d GROUP BY ALL
