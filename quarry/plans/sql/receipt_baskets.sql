-- One basket per receipt: distinct products ascending, their number, the first sale time.
SELECT receipt_id,
       COALESCE(list_sort(list(DISTINCT product_id) FILTER (WHERE product_id IS NOT NULL)), []::BIGINT[]) AS items,
       CAST(COUNT(DISTINCT product_id) AS INTEGER) AS n_items,
       MIN(sold_at) AS first_sold_at
FROM purchase_lines
GROUP BY receipt_id
