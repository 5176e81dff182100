-- Rating lines that cannot be used, with the first fault among fields, row_id, col_id, value.
WITH body AS (
  SELECT file_name, line_no, line, string_split(line, ',') AS f
  FROM rating_text WHERE line_no <> 0 AND trim(line) <> ''
),
parsed AS (
  SELECT file_name, line_no, line, len(f) AS n,
         CASE WHEN regexp_full_match(trim(f[1]), '[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS row_id,
         CASE WHEN regexp_full_match(trim(f[2]), '[0-9]+') THEN TRY_CAST(trim(f[2]) AS BIGINT) END AS col_id,
         CASE WHEN regexp_full_match(trim(f[3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(f[3]) AS DOUBLE) END AS value
  FROM body
),
judged AS (
  SELECT *, CASE WHEN n < 3 THEN 'fields'
                 WHEN row_id IS NULL OR row_id < 1 THEN 'row_id'
                 WHEN col_id IS NULL OR col_id < 1 THEN 'col_id'
                 WHEN value IS NULL OR isnan(value) OR isinf(value) THEN 'value' END AS reason
  FROM parsed
)
SELECT file_name, line_no, line, reason FROM judged WHERE reason IS NOT NULL
