-- Accepted rating lines with their typed fields.
WITH body AS (
  SELECT file_name, line_no, string_split(line, ',') AS f
  FROM rating_text WHERE line_no <> 0 AND trim(line) <> ''
),
parsed AS (
  SELECT file_name, line_no, len(f) AS n,
         CASE WHEN regexp_full_match(trim(f[1]), '[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS row_id,
         CASE WHEN regexp_full_match(trim(f[2]), '[0-9]+') THEN TRY_CAST(trim(f[2]) AS BIGINT) END AS col_id,
         CASE WHEN regexp_full_match(trim(f[3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(f[3]) AS DOUBLE) END AS value
  FROM body
)
SELECT file_name, line_no, row_id, col_id, value FROM parsed
WHERE n >= 3 AND row_id >= 1 AND col_id >= 1 AND value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)
