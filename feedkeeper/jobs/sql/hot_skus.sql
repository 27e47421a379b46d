-- The 20 SKUs with most stock-movement deliveries and their share of all rows.
WITH counts AS (SELECT sku, count(*) AS row_count FROM movement_events WHERE sku IS NOT NULL GROUP BY sku),
total AS (SELECT count(*) AS n FROM movement_events)
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, sku ASC) AS INTEGER) AS rank, sku, row_count,
       row_count / (SELECT n FROM total)::DOUBLE AS share
FROM counts ORDER BY row_count DESC, sku ASC LIMIT 20
