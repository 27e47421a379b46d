SELECT 'fct_daily_sales' AS mart, order_date AS day, store_id AS place, currency AS item,
       order_count AS entry_count, CAST(net_sales AS DECIMAL(38,2)) AS total
FROM {daily_sales}
UNION ALL
SELECT 'fct_inventory_position', movement_date, location_id, sku, movement_count, CAST(net_quantity_change AS DECIMAL(38,2))
FROM {inventory_position}
