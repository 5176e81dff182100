-- Frequent product sets of at most four products at ratio 0.01, level by level.
-- is grown from an occurrence of a frequent set of size k and kept when at least T baskets hold it.
WITH RECURSIVE
baskets AS (SELECT DISTINCT receipt_id, product_id AS item FROM purchase_lines WHERE product_id IS NOT NULL),
threshold AS (
  SELECT GREATEST(1, FLOOR(CAST(0.01 AS DOUBLE) * COUNT(DISTINCT receipt_id)))::BIGINT AS t FROM purchase_lines
),
occurrences(receipt_id, items) AS (
  SELECT receipt_id, items FROM (
    SELECT receipt_id, [item] AS items, COUNT(*) OVER (PARTITION BY item) AS c FROM baskets
  ) WHERE c >= (SELECT t FROM threshold)
  UNION ALL
  SELECT receipt_id, items FROM (
    SELECT o.receipt_id, list_append(o.items, b.item) AS items,
           COUNT(*) OVER (PARTITION BY list_append(o.items, b.item)) AS c
      FROM occurrences o JOIN baskets b ON b.receipt_id = o.receipt_id AND b.item > o.items[-1] AND len(o.items) < 4
  ) WHERE c >= (SELECT t FROM threshold)
)
SELECT items, CAST(len(items) AS INTEGER) AS size, CAST(COUNT(*) AS BIGINT) AS support
FROM occurrences
GROUP BY items
