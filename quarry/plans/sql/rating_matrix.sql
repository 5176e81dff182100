-- Latest score per (user, product) by (rated_at, ingested_at, rating_id), inside the shape.
WITH shape AS (
  SELECT (SELECT MAX(user_id) FROM ratings) AS r, (SELECT MAX(product_id) FROM catalog) AS c
),
latest AS (
  SELECT user_id AS row_id, product_id AS col_id,
         arg_max(CAST(score AS DOUBLE), (rated_at, ingested_at, rating_id)) AS value
  FROM ratings WHERE score IS NOT NULL GROUP BY user_id, product_id
)
SELECT row_id, col_id, value FROM latest, shape WHERE row_id <= shape.r AND col_id <= shape.c
