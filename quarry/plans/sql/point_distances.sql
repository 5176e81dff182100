-- All pairs of 'bands' sample points at most 0.1 apart (brute force over the sample).
WITH p AS (
  SELECT point_id, coords FROM points WHERE dataset = 'bands' AND in_sample AND len(coords) = 2
)
SELECT a.point_id AS left_id, b.point_id AS right_id,
       sqrt((a.coords[1] - b.coords[1]) ^ 2 + (a.coords[2] - b.coords[2]) ^ 2) AS distance
FROM p a JOIN p b ON a.point_id < b.point_id
WHERE (a.coords[1] - b.coords[1]) ^ 2 + (a.coords[2] - b.coords[2]) ^ 2 <= 0.1 * 0.1
