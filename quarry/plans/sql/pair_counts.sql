-- Receipt count of every pair of distinct products bought together.
WITH baskets AS (SELECT DISTINCT receipt_id, product_id AS item FROM purchase_lines WHERE product_id IS NOT NULL)
SELECT [a.item, b.item] AS items, CAST(2 AS INTEGER) AS size, CAST(COUNT(*) AS BIGINT) AS support
FROM baskets a JOIN baskets b ON a.receipt_id = b.receipt_id AND a.item < b.item
GROUP BY a.item, b.item
