-- Order deliveries landed on 2026-04-15, all columns, repeats kept.
SELECT * FROM order_events WHERE bronze_date = DATE '2026-04-15'
