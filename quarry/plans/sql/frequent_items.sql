-- Products on at least T receipts at ratio 0.01.
WITH baskets AS (SELECT DISTINCT receipt_id, product_id AS item FROM purchase_lines WHERE product_id IS NOT NULL),
threshold AS (
  SELECT GREATEST(1, FLOOR(CAST(0.01 AS DOUBLE) * COUNT(DISTINCT receipt_id)))::BIGINT AS t FROM purchase_lines
)
SELECT item, CAST(COUNT(*) AS BIGINT) AS support
FROM baskets GROUP BY item HAVING COUNT(*) >= (SELECT t FROM threshold)
