-- Every order id of the four staged feeds: where it occurs, and captured payments against the order's amount.
WITH stg_orders AS {staged_orders},
stg_payments AS {staged_payments},
stg_shipments AS {staged_shipments},
stg_returns AS {staged_returns},
latest_orders AS {latest_order_per_business_key},
captured AS {captured_payment_totals},
refunds AS {refund_totals},
ids AS (
  SELECT order_id FROM stg_orders UNION SELECT order_id FROM stg_payments
  UNION SELECT order_id FROM stg_shipments UNION SELECT order_id FROM stg_returns
)
SELECT
  order_id,
  order_id IN (SELECT order_id FROM stg_orders) AS in_orders,
  order_id IN (SELECT order_id FROM stg_payments) AS in_payments,
  order_id IN (SELECT order_id FROM stg_shipments) AS in_shipments,
  order_id IN (SELECT order_id FROM stg_returns) AS in_returns,
  order_status,
  net_amount,
  coalesce(captured_amount, 0) AS captured_amount,
  coalesce(refund_amount, 0) AS refund_amount,
  coalesce(captured_amount, 0) - net_amount AS capture_difference
FROM ids LEFT JOIN latest_orders USING (order_id) LEFT JOIN captured USING (order_id) LEFT JOIN refunds USING (order_id)
