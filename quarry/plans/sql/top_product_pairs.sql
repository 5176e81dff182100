-- The 100 pairs on the most receipts, ties to the smaller first and then second product.
WITH baskets AS (SELECT DISTINCT receipt_id, product_id AS item FROM purchase_lines WHERE product_id IS NOT NULL),
pairs AS (
  SELECT a.item AS x, b.item AS y, COUNT(*) AS support
  FROM baskets a JOIN baskets b ON a.receipt_id = b.receipt_id AND a.item < b.item
  GROUP BY a.item, b.item
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY support DESC, x, y) AS INTEGER) AS rank, [x, y] AS items,
       CAST(support AS BIGINT) AS support
FROM pairs ORDER BY support DESC, x, y LIMIT 100
