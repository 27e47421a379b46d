-- Per day, location and SKU: the running stock before and after, and its lowest point within the day.
WITH movements AS {staged_inventory_movements},
balances AS (
  SELECT *, sum(quantity_delta) OVER (PARTITION BY location_id, sku ORDER BY movement_timestamp) AS balance
  FROM movements
)
SELECT
  movement_date, location_id, sku,
  CAST(arg_max(balance, movement_timestamp) - sum(quantity_delta) AS BIGINT) AS opening_balance,
  CAST(arg_max(balance, movement_timestamp) AS BIGINT) AS closing_balance,
  CAST(min(balance) AS BIGINT) AS lowest_balance
FROM balances
GROUP BY ALL
