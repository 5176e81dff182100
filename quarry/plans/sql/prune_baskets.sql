-- Every receipt reduced to its products that are on at least T receipts (ratio 0.01).
WITH baskets AS (SELECT DISTINCT receipt_id, product_id AS item FROM purchase_lines WHERE product_id IS NOT NULL),
threshold AS (
  SELECT GREATEST(1, FLOOR(CAST(0.01 AS DOUBLE) * COUNT(DISTINCT receipt_id)))::BIGINT AS t FROM purchase_lines
),
frequent AS (SELECT item FROM baskets GROUP BY item HAVING COUNT(*) >= (SELECT t FROM threshold)),
kept AS (SELECT receipt_id, list_sort(list(item)) AS items FROM baskets JOIN frequent USING (item) GROUP BY receipt_id),
receipts AS (SELECT DISTINCT receipt_id FROM purchase_lines)
SELECT r.receipt_id, COALESCE(k.items, []::BIGINT[]) AS items
FROM receipts r LEFT JOIN kept k USING (receipt_id)
