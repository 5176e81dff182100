-- One row per line_id; repeated deliveries are identical rows.
SELECT DISTINCT ON (line_id) line_id, receipt_id, shop_id, product_id, quantity, unit_price, channel, sold_at, loaded_at
FROM purchase_lines
