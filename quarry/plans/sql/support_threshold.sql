-- Number of receipts and the minimum basket count at ratio 0.01.
SELECT CAST(COUNT(DISTINCT receipt_id) AS BIGINT) AS n_baskets,
       CAST(GREATEST(1, FLOOR(CAST(0.01 AS DOUBLE) * COUNT(DISTINCT receipt_id))) AS BIGINT) AS min_count
FROM purchase_lines
