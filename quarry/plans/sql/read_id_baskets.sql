-- Integer basket files: distinct item ids ascending and the number of rejected tokens per line.
WITH lines AS (SELECT file_name, line_no, line FROM basket_text WHERE starts_with(file_name, 'baskets/ids/')),
tokens AS (
  SELECT file_name, line_no, regexp_replace(t, '^[ \t]+|[ \t]+$', '', 'g') AS tok
  FROM lines, unnest(CASE WHEN line IS NULL THEN []::VARCHAR[] ELSE string_split(line, ',') END) AS u(t)
),
judged AS (
  SELECT file_name, line_no, tok,
         CASE WHEN regexp_full_match(tok, '[0-9]+') THEN TRY_CAST(tok AS BIGINT) END AS id
  FROM tokens WHERE tok <> ''
)
SELECT l.file_name, l.line_no,
       COALESCE(list_sort(list(DISTINCT j.id) FILTER (WHERE j.id IS NOT NULL)), []::BIGINT[]) AS items,
       CAST(COUNT(j.tok) FILTER (WHERE j.id IS NULL) AS INTEGER) AS rejected
FROM lines l LEFT JOIN judged j ON j.file_name = l.file_name AND j.line_no = l.line_no
GROUP BY l.file_name, l.line_no
