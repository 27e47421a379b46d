-- Orders under the v2 privacy rules: e-mail hashed, device key removed.
SELECT event_id, event_time, ingested_at, order_id, customer_id, sha256(lower(trim(customer_email, ' '))) AS customer_email,
       store_id, order_status, currency, gross_amount, discount_amount, sales_channel
FROM order_events
