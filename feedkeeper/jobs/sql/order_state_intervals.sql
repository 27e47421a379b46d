-- Intervals over which an order's status, store, currency and net amount stayed the same.
WITH stg_orders AS {staged_orders},
events AS (
  SELECT * FROM stg_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id, order_timestamp
    ORDER BY ingested_at DESC, customer_id DESC NULLS LAST, customer_email_hash DESC NULLS LAST, store_id DESC NULLS LAST,
      order_status DESC NULLS LAST, currency DESC NULLS LAST, gross_amount DESC NULLS LAST, discount_amount DESC NULLS LAST,
      processed_at DESC NULLS LAST
  ) = 1
),
changes AS (
  SELECT * FROM events
  WINDOW w AS (PARTITION BY order_id ORDER BY order_timestamp)
  QUALIFY row_number() OVER w = 1
    OR order_status IS DISTINCT FROM lag(order_status) OVER w OR store_id IS DISTINCT FROM lag(store_id) OVER w
    OR currency IS DISTINCT FROM lag(currency) OVER w OR net_amount IS DISTINCT FROM lag(net_amount) OVER w
)
SELECT order_id, order_timestamp AS valid_from,
  lead(order_timestamp) OVER (PARTITION BY order_id ORDER BY order_timestamp) AS valid_to,
  order_status, store_id, currency, net_amount
FROM changes
